SELECT eligible, matched, eligible - matched AS unmatched,
       CASE WHEN eligible = 0 THEN 0.0
            ELSE CAST(round(CAST(CAST(matched / eligible * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) END AS coverage_pct
FROM w_coverage
