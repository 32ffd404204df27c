SELECT change_id, pnrhash, seg_seq_nbr, orig_ap_cd, destn_ap_cd, opt_aln_cd, fl_dt,
       change_ts AS valid_from,
       lead(change_ts) OVER leg AS valid_to,
       lead(change_type) OVER leg AS ended_by
FROM (SELECT DISTINCT * FROM segment_changes WHERE change_type IN ('I', 'U', 'D'))
WINDOW leg AS (PARTITION BY pnrhash, seg_seq_nbr ORDER BY change_ts, change_id)
QUALIFY change_type <> 'D'
