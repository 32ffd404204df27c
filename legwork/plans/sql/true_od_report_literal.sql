SELECT id, PNRCreateDate, IssueAirlineCode, PNR, SegSequenceNumber,
       literal_od AS true_od,
       if(opt_aln_cd = 'EY', literal_od, NULL) AS online_od,
       online_od_itinerary,
       if(opt_aln_cd = 'EY', literal_od_km, NULL) AS online_od_distance,
       journey_operating, point_of_commencement, point_of_finish,
       literal_distance AS true_od_distance
FROM literally_judged_rows
