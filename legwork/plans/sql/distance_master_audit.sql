SELECT pairs.orig AS airport_origin_code, pairs.dest AS airport_destination_code, master_rows,
       (SELECT count(*) FROM pnr_segments WHERE orig_ap_cd = pairs.orig AND destn_ap_cd = pairs.dest) AS leg_rows,
       min_km, max_km, back.km AS reverse_km, direct.km AS great_circle_km,
       CASE WHEN min_km IS NULL THEN 'no_distance'
            WHEN min_km < max_km THEN 'conflict'
            WHEN min_km <= 0 AND pairs.orig <> pairs.dest THEN 'not_positive'
            WHEN min_km < 0.9 * direct.km OR min_km > 1.5 * direct.km THEN 'implausible'
            WHEN back.km IS NULL THEN 'no_reverse'
            WHEN back.km <> min_km THEN 'asymmetric'
            ELSE 'ok' END AS finding
FROM (
    SELECT airport_origin_code AS orig, airport_destination_code AS dest, count(*) AS master_rows,
           min(distance_in_km) AS min_km, max(distance_in_km) AS max_km
    FROM distance_master
    WHERE orig IS NOT NULL AND dest IS NOT NULL
    GROUP BY ALL
) AS pairs
LEFT JOIN published AS back ON back.orig = pairs.dest AND back.dest = pairs.orig
LEFT JOIN great_circles AS direct ON direct.orig = pairs.orig AND direct.dest = pairs.dest
