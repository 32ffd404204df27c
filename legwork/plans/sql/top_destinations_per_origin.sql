SELECT od_orig,
       row_number() OVER (PARTITION BY od_orig ORDER BY journeys DESC, od_dest)::INTEGER AS dest_rank,
       od_dest, journeys,
       journeys / sum(journeys) OVER (PARTITION BY od_orig) AS origin_share
FROM markets
QUALIFY dest_rank <= 5
