WITH turns AS (
    SELECT pnrhash, od_orig AS home, destn_ap_cd AS farthest, leg_no, n_legs
    FROM legs
    JOIN current_journeys USING (pnrhash)
    JOIN pair_km ON orig = od_orig AND dest = destn_ap_cd
    WHERE od_orig = od_dest AND destn_ap_cd <> od_orig AND km IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pnrhash ORDER BY km DESC, seg_seq_nbr) = 1
)
SELECT halves.*, km AS od_km
FROM (
    SELECT pnrhash, 'out' AS direction, home AS od_orig, farthest AS od_dest, leg_no AS n_legs FROM turns
    UNION ALL
    SELECT pnrhash, 'back', farthest, home, n_legs - leg_no FROM turns
) AS halves
LEFT JOIN pair_km ON orig = od_orig AND dest = od_dest
