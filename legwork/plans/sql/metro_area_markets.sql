WITH RECURSIVE neighbours AS MATERIALIZED (SELECT orig, dest FROM great_circles WHERE km <= 80),
chained AS (
    SELECT orig, dest FROM neighbours
    UNION
    SELECT chained.orig, neighbours.dest FROM chained JOIN neighbours ON neighbours.orig = chained.dest
), areas AS (
    SELECT orig AS code, min(dest) AS area FROM chained GROUP BY ALL
)
SELECT coalesce(a.area, od_orig) AS orig_area, coalesce(b.area, od_dest) AS dest_area,
       sum(journeys)::BIGINT AS journeys, count(*) AS n_markets
FROM markets
LEFT JOIN areas AS a ON a.code = od_orig
LEFT JOIN areas AS b ON b.code = od_dest
GROUP BY ALL
