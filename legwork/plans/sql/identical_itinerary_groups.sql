SELECT pnrhash, min(pnrhash) OVER alike AS group_id, count(*) OVER alike AS group_size, len(flights) AS n_legs
FROM (
    SELECT pnrhash, list([orig_ap_cd, destn_ap_cd, opt_aln_cd, fl_dt] ORDER BY leg_no) AS flights
    FROM legs
    GROUP BY pnrhash
    HAVING count(*) = count(orig_ap_cd || destn_ap_cd || opt_aln_cd || fl_dt)
)
WINDOW alike AS (PARTITION BY flights)
QUALIFY group_size > 1
