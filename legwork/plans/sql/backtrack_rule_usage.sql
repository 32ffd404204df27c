WITH rules AS (
    SELECT orig, dest, count(*) AS master_rows
    FROM backtrack_master
    WHERE orig IS NOT NULL AND dest IS NOT NULL
    GROUP BY ALL
), hits AS (
    SELECT orig, dest, pnrhash, count(DISTINCT (orig, dest)) OVER (PARTITION BY pnrhash) AS rules_hit
    FROM rules JOIN pnr_segments ON orig = orig_ap_cd AND dest = destn_ap_cd
)
SELECT orig, dest, master_rows, count(pnrhash) AS leg_rows, count(DISTINCT pnrhash) AS journeys,
       count(DISTINCT pnrhash) FILTER (rules_hit = 1) AS sole_journeys
FROM rules LEFT JOIN hits USING (orig, dest)
GROUP BY ALL
