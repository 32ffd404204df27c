SELECT id, PNRCreateDate, IssueAirlineCode, PNR, SegSequenceNumber, true_od, online_od, online_od_itinerary,
       online_od_distance, coalesce(string_agg(journey_operating, ' '), '') AS journey_operating,
       point_of_commencement, point_of_finish, true_od_distance
FROM report
GROUP BY ALL
