WITH checked AS (
    SELECT line_id, file_name,
           if(ends_with(raw_line, chr(13)), left(raw_line, -1), raw_line) AS line,
           string_split(line, ',') AS fields,
           CASE WHEN len(fields) <> 6 THEN 'field_count'
                WHEN fields[1] = '' THEN 'no_booking'
                WHEN NOT regexp_full_match(fields[2], '[0-9]{1,9}') THEN 'bad_sequence'
                ELSE 'ok' END AS status,
           if(status = 'ok', fields, NULL) AS leg
    FROM segment_feed
)
SELECT line_id, file_name, status, leg[1] AS pnrhash, leg[2]::INTEGER AS seg_seq_nbr,
       nullif(leg[3], '') AS orig_ap_cd, nullif(leg[4], '') AS destn_ap_cd,
       nullif(leg[5], '') AS opt_aln_cd, nullif(leg[6], '') AS fl_dt
FROM checked
WHERE line NOT IN ('', 'pnrhash,seg_seq_nbr,orig_ap_cd,destn_ap_cd,opt_aln_cd,fl_dt')
