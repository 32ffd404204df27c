SELECT od_orig, od_dest, count(*) AS journeys,
       count(*) FILTER (own_rows = n_rows) AS online_journeys,
       count(*) FILTER (own_rows BETWEEN 1 AND n_rows - 1) AS shared_journeys,
       count(*) FILTER (own_rows = 0) AS offline_journeys,
       (online_journeys + shared_journeys) / journeys AS own_share
FROM (
    SELECT pnrhash, od_orig, od_dest, n_rows, count(*) FILTER (opt_aln_cd = 'EY') AS own_rows
    FROM journey_rows
    GROUP BY ALL
)
WHERE od_orig <> od_dest
GROUP BY od_orig, od_dest
