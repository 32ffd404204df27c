WITH areas AS (
    SELECT ap_cd_val AS code, min(country_cd) AS country, min(region_cd) AS world_region
    FROM location_master
    GROUP BY ALL
)
SELECT area_level, coalesce(from_area, 'unknown') AS orig_area, coalesce(to_area, 'unknown') AS dest_area,
       count(*) AS journeys, count(km) AS measured_journeys, sum(km) AS od_km
FROM (
    SELECT km, unnest(['country', 'region', 'all']) AS area_level,
           unnest([a.country, a.world_region, 'all']) AS from_area,
           unnest([b.country, b.world_region, 'all']) AS to_area
    FROM delivered_journeys
    LEFT JOIN areas AS a ON a.code = od_orig
    LEFT JOIN areas AS b ON b.code = od_dest
    LEFT JOIN pair_km ON orig = od_orig AND dest = od_dest
)
GROUP BY ALL
