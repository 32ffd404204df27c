SELECT id, PNRCreateDate, IssueAirlineCode, PNR, SegSequenceNumber,
       chosen AS true_od,
       if(opt_aln_cd = 'EY', chosen, NULL) AS online_od,
       online_od_itinerary,
       if(opt_aln_cd = 'EY', od_distance, NULL) AS online_od_distance,
       od_orig || coalesce(' ' || stops, '') AS journey_operating,
       point_of_commencement, point_of_finish,
       if(takes_od, od_distance, segment_distance) AS true_od_distance
FROM (
    SELECT *, is_break_sum > 0 OR od_distance > journey_km AS takes_od,
           if(takes_od, online_od_itinerary, orig_ap_cd || '-' || destn_ap_cd) AS chosen
    FROM judged_rows
)
