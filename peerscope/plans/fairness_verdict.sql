gaps AS (
    SELECT count(*) AS anomalies_without_benchmark FROM w_markup m
    WHERE NOT EXISTS (SELECT 1 FROM prior_benchmarks b
                      WHERE b.rndrg_prvdr_type = m.rndrg_prvdr_type AND b.hcpcs_cd = m.hcpcs_cd)
)
SELECT g.anomalies_without_benchmark, c.eligible - c.matched AS unmatched,
       g.anomalies_without_benchmark = 0 AND c.eligible - c.matched = 0 AS passed
FROM gaps g, w_coverage c
