SELECT coalesce(opt_aln_cd, '?') AS carrier,
       count(*) AS n_rows,
       count(*) FILTER (true_od IS DISTINCT FROM literal_od) AS label_changes,
       count(*) FILTER (true_od_distance IS DISTINCT FROM literal_distance
                        AND coalesce(abs(true_od_distance - literal_distance) > 0.001, true)) AS distance_changes,
       coalesce(sum(true_od_distance), 0) AS report_km,
       coalesce(sum(literal_distance), 0) AS literal_km
FROM literally_judged_rows
GROUP BY ALL
