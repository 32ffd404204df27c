WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT opt_aln_cd,
           unnest([orig_ap_cd, destn_ap_cd]) AS airport, unnest([destn_ap_cd, orig_ap_cd]) AS onward
    FROM pnr_segments
    WHERE opt_aln_cd IS NOT NULL AND orig_ap_cd <> destn_ap_cd
), reach AS (
    SELECT opt_aln_cd, airport AS reached_from, airport FROM links
    UNION
    SELECT opt_aln_cd, reached_from, onward
    FROM reach JOIN links USING (opt_aln_cd, airport)
    WHERE reached_from < onward
)
SELECT opt_aln_cd, airport, min(reached_from) AS component,
       count(*) OVER (PARTITION BY opt_aln_cd, min(reached_from)) AS component_size
FROM reach
GROUP BY opt_aln_cd, airport
