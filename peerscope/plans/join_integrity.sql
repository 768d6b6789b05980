counts AS (
    SELECT count(*) AS total_facts,
           count(*) FILTER (WHERE rndrg_npi NOT IN (SELECT rndrg_npi FROM prior_providers WHERE rndrg_npi IS NOT NULL)) AS orphan_facts
    FROM lines
)
SELECT total_facts, orphan_facts,
       CASE WHEN total_facts = 0 THEN 0.0
            ELSE CAST(round(CAST(CAST(orphan_facts / total_facts * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) END AS orphan_pct,
       orphan_facts > 0 AS has_orphans
FROM counts
