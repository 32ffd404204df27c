SELECT pnrhash, count(*) AS n_rows,
       coalesce(list(token ORDER BY place) FILTER (token IS NOT NULL), []) AS journey_itinerary,
       first(orig_ap_cd ORDER BY place) || coalesce(string_agg(token, ' ' ORDER BY place), '') AS journey_operating
FROM (SELECT *, opt_aln_cd || ' ' || destn_ap_cd AS token FROM placed_rows)
GROUP BY pnrhash
