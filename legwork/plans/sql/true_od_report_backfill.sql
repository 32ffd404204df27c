SELECT coalesce(strftime(flight_day, '%Y-%m'), 'undated') AS flight_month,
       count(*) AS n_rows,
       count(DISTINCT PNR) AS n_journeys,
       count(DISTINCT true_od) AS n_true_ods,
       sum(true_od_distance) AS true_od_km
FROM judged_rows
GROUP BY ALL
