counts AS (
    SELECT rndrg_prvdr_type, count(*) AS cnt FROM prior_providers
    WHERE rndrg_prvdr_type IS NOT NULL GROUP BY rndrg_prvdr_type
)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, rndrg_prvdr_type ASC) AS INTEGER) AS position,
       rndrg_prvdr_type, cnt
FROM counts ORDER BY cnt DESC, rndrg_prvdr_type ASC LIMIT 10
