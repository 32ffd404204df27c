SELECT opt_aln_cd, count(DISTINCT pnrhash) AS journeys, sum(measured_legs.km) AS flown_km,
       sum(measured_legs.km / journey_km) AS journey_shares,
       sum(measured_legs.km / journey_km * od.km) AS prorated_od_km
FROM measured_legs
JOIN (
    SELECT pnrhash, sum(km) AS journey_km
    FROM measured_legs
    GROUP BY pnrhash
    HAVING count(*) = count(opt_aln_cd) FILTER (km > 0)
) USING (pnrhash)
JOIN current_journeys USING (pnrhash)
JOIN pair_km AS od ON orig = od_orig AND dest = od_dest AND od.km IS NOT NULL
GROUP BY opt_aln_cd
