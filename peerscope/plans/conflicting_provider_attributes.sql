variants AS (
    SELECT rndrg_npi, rndrg_prvdr_last_org_name, rndrg_prvdr_first_name, rndrg_prvdr_crdntl,
           rndrg_prvdr_type, count(*) AS n
    FROM lines GROUP BY ALL
)
SELECT rndrg_npi, count(*) AS variants, sum(n) AS lines, count(DISTINCT rndrg_prvdr_type) AS specialties
FROM variants GROUP BY rndrg_npi HAVING count(*) >= 2
