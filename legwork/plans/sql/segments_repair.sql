WITH spellings AS (
    SELECT code, translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidy
    FROM (SELECT DISTINCT unnest([orig_ap_cd, destn_ap_cd, opt_aln_cd]) AS code FROM pnr_segments)
),
misspelt_airports AS (
    FROM spellings
    SEMI JOIN location_master AS right_spelling ON right_spelling.ap_cd_val = tidy
    ANTI JOIN location_master AS own_spelling ON own_spelling.ap_cd_val = code
),
compared AS (
    SELECT leg.*, orig.tidy AS new_orig, dest.tidy AS new_dest, carrier.tidy AS new_carrier,
           CASE WHEN regexp_full_match(fl_dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(fl_dt, '%d/%m/%Y')
                WHEN regexp_full_match(fl_dt, '[0-9]{2}[A-Za-z]{3}[0-9]{2}')
                THEN try_strptime(fl_dt[:5] || '20' || fl_dt[6:], '%d%b%Y') END::DATE::VARCHAR AS new_date
    FROM pnr_segments AS leg
    LEFT JOIN misspelt_airports AS orig ON orig.code = orig_ap_cd
    LEFT JOIN misspelt_airports AS dest ON dest.code = destn_ap_cd
    LEFT JOIN spellings AS carrier ON carrier.code = opt_aln_cd
)
SELECT pnrhash, seg_seq_nbr,
       coalesce(new_orig, c.orig_ap_cd) AS orig_ap_cd,
       coalesce(new_dest, c.destn_ap_cd) AS destn_ap_cd,
       new_carrier AS opt_aln_cd,
       coalesce(new_date, c.fl_dt) AS fl_dt,
       rec_ts, remarks,
       nullif(concat_ws(',', if(new_orig IS NOT NULL, 'orig_ap_cd', NULL),
                             if(new_dest IS NOT NULL, 'destn_ap_cd', NULL),
                             if(new_carrier <> c.opt_aln_cd, 'opt_aln_cd', NULL),
                             if(new_date IS NOT NULL, 'fl_dt', NULL)), '') AS repaired
FROM compared AS c
