counts AS (
    SELECT 'v_billing_elasticity_anomalies' AS view_name, count(*) AS row_count FROM w_markup
    UNION ALL SELECT 'v_em_upcoding_anomalies', count(*) FROM w_upcoding
    UNION ALL SELECT 'v_provider_peer_benchmark', count(*) FROM w_variance
)
SELECT view_name, row_count, CASE WHEN row_count > 0 THEN 'OK' ELSE 'ZERO' END AS status FROM counts
