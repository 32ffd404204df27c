SELECT orig_ap_cd, destn_ap_cd, sum(n)::BIGINT AS journeys,
       coalesce(sum(n) FILTER (is_local), 0)::BIGINT AS local_journeys,
       count(*) AS n_markets,
       first(od_orig ORDER BY n DESC, od_orig, od_dest) FILTER (NOT is_local) AS feed_orig,
       first(od_dest ORDER BY n DESC, od_orig, od_dest) FILTER (NOT is_local) AS feed_dest,
       coalesce(max(n) FILTER (NOT is_local), 0) AS feed_journeys
FROM (
    SELECT orig_ap_cd, destn_ap_cd, od_orig, od_dest, od_orig = orig_ap_cd AND od_dest = destn_ap_cd AS is_local,
           count(DISTINCT pnrhash) AS n
    FROM journey_rows
    WHERE od_orig <> od_dest AND orig_ap_cd IS NOT NULL AND destn_ap_cd IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
