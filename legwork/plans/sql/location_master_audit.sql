WITH ends AS (
    SELECT unnest([orig, dest]) AS code, unnest([dest, orig]) AS partner, km
    FROM published
    WHERE km > 0 AND orig <> dest
),
images AS (
    SELECT code, unnest(['none', 'latitude', 'longitude', 'both']) AS axis,
           unnest([lat, -lat, lat, -lat]) AS lat, unnest([lon, lon, -lon, -lon]) AS lon
    FROM positions
),
fits AS (
    SELECT code, axis, count(*) AS checked, count(*) FILTER (km BETWEEN 0.9 * direct AND 1.5 * direct) AS fitting
    FROM (
        SELECT a.code, axis, km,
               2 * 6371 * asin(sqrt(least(1, greatest(0,
                   sin(radians(b.lat - a.lat) / 2) ** 2
                   + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)))) AS direct
        FROM ends JOIN images AS a USING (code) JOIN positions AS b ON b.code = partner
    )
    GROUP BY ALL
),
uses AS (
    SELECT code, count(*) AS n
    FROM (
        SELECT unnest([orig_ap_cd, destn_ap_cd]) AS code
        FROM pnr_segments LEFT JOIN published ON orig = orig_ap_cd AND dest = destn_ap_cd
        WHERE km IS NULL
    )
    GROUP BY code
)
SELECT code AS ap_cd_val,
       coalesce(uses.n, 0) AS fallback_uses,
       coalesce(own.checked, 0) AS checked_pairs,
       coalesce(own.fitting, 0) AS fitting_pairs,
       CASE WHEN lat IS NULL THEN 'no_position'
            WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'out_of_range'
            WHEN checked_pairs = 0 THEN 'unchecked'
            WHEN fitting_pairs >= checked_pairs / 2 THEN 'ok'
            WHEN mirror.fitting > checked_pairs / 2 THEN 'wrong_hemisphere'
            ELSE 'misplaced' END AS finding,
       if(finding = 'wrong_hemisphere', mirror.axis, NULL) AS sign_to_flip
FROM (SELECT DISTINCT ap_cd_val AS code FROM location_master WHERE code IS NOT NULL)
LEFT JOIN positions USING (code)
LEFT JOIN uses USING (code)
LEFT JOIN (FROM fits WHERE axis = 'none') AS own USING (code)
LEFT JOIN (
    FROM fits WHERE axis <> 'none' QUALIFY row_number() OVER (PARTITION BY code ORDER BY fitting DESC, axis DESC) = 1
) AS mirror USING (code)
