SELECT od_orig, od_dest, count(*) AS journeys, sum(n_rows)::BIGINT AS leg_rows
FROM delivered_journeys
WHERE od_orig IS NOT NULL AND od_dest IS NOT NULL
GROUP BY ALL
