SELECT (2 ** floor(log2(journey.n_rows)))::BIGINT AS rows_from,
       count(*) AS journeys,
       sum(journey.n_rows)::BIGINT AS n_rows,
       sum(journey.n_rows * length(coalesce(stops, '')))::DOUBLE AS stop_characters,
       first(pnrhash ORDER BY journey.n_rows DESC, pnrhash) AS largest_booking,
       max(journey.n_rows) AS largest_rows
FROM delivered_journeys AS journey
GROUP BY rows_from
