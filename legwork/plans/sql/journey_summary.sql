SELECT pnrhash, n_legs, od_orig, od_dest, km AS od_km, first_date, last_date, flown_km,
       CASE WHEN km > 0 AND od_orig <> od_dest THEN flown_km / km END AS circuity,
       CASE WHEN od_orig IS NULL OR od_dest IS NULL THEN 'unknown'
            WHEN od_orig = od_dest THEN 'round_trip'
            WHEN n_legs = 1 THEN 'nonstop'
            ELSE 'multi_leg' END AS shape
FROM current_journeys
JOIN (
    SELECT pnrhash, min(flight_day) AS first_date, max(flight_day) AS last_date,
           if(bool_or(km IS NULL), NULL, sum(km)) AS flown_km
    FROM measured_legs
    GROUP BY pnrhash
) USING (pnrhash)
LEFT JOIN pair_km ON orig = od_orig AND dest = od_dest
