WITH used AS (
    SELECT code, count(*) AS uses, count(DISTINCT pnrhash) AS journeys,
           translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidied
    FROM (SELECT pnrhash, unnest([orig_ap_cd, destn_ap_cd]) AS code FROM pnr_segments)
    WHERE code IS NOT NULL
    GROUP BY code
), listings AS (
    SELECT ap_cd_val AS code, count(*) AS n FROM location_master GROUP BY ALL
)
SELECT code, uses, journeys,
       CASE WHEN lat IS NOT NULL THEN 'located' WHEN n IS NOT NULL THEN 'no_position' ELSE 'absent' END AS status,
       coalesce(n, 0) AS master_rows,
       CASE WHEN n IS NULL AND tidied IN (SELECT ap_cd_val FROM location_master) THEN tidied END AS suggestion
FROM used LEFT JOIN listings USING (code) LEFT JOIN positions USING (code)
