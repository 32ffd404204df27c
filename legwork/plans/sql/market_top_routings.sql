SELECT od_orig, od_dest,
       row_number() OVER (PARTITION BY od_orig, od_dest ORDER BY count(*) DESC, routing)::INTEGER AS routing_rank,
       routing, count(*) AS journeys,
       count(*) / sum(count(*)) OVER (PARTITION BY od_orig, od_dest) AS market_share
FROM (
    SELECT od_orig, od_dest, od_orig || '-' || string_agg(coalesce(destn_ap_cd, '?'), '-' ORDER BY leg_no) AS routing
    FROM legs JOIN current_journeys USING (pnrhash)
    WHERE od_orig <> od_dest
    GROUP BY pnrhash, od_orig, od_dest
)
GROUP BY od_orig, od_dest, routing
QUALIFY routing_rank <= 3
