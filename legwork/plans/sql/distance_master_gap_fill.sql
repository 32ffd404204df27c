SELECT orig AS airport_origin_code, dest AS airport_destination_code,
       count(*) FILTER (is_leg) AS leg_rows,
       count(*) FILTER (NOT is_leg) AS od_journeys,
       great_circles.km AS great_circle_km
FROM (
    SELECT orig_ap_cd AS orig, destn_ap_cd AS dest, true AS is_leg FROM pnr_segments
    UNION ALL
    SELECT od_orig, od_dest, false FROM delivered_journeys
)
LEFT JOIN published USING (orig, dest)
LEFT JOIN great_circles USING (orig, dest)
WHERE orig IS NOT NULL AND dest IS NOT NULL AND published.km IS NULL
GROUP BY ALL
