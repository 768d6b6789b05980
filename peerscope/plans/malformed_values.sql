per_value AS (
    SELECT source_table, 'tot_benes' AS column_name, tot_benes AS raw, t_benes AS t, '-?[0-9]+' AS pat FROM numtext
    UNION ALL SELECT source_table, 'tot_srvcs', tot_srvcs, t_srvcs, '-?([0-9]+\.?[0-9]*|\.[0-9]+)' FROM numtext
    UNION ALL SELECT source_table, 'avg_srvc_smtd_chrg', avg_srvc_smtd_chrg, t_sub, '-?([0-9]+\.?[0-9]*|\.[0-9]+)' FROM numtext
    UNION ALL SELECT source_table, 'avg_medcr_alwd_amt', avg_medcr_alwd_amt, t_alw, '-?([0-9]+\.?[0-9]*|\.[0-9]+)' FROM numtext
    UNION ALL SELECT source_table, 'avg_medcr_pymt_amt', avg_medcr_pymt_amt, t_pay, '-?([0-9]+\.?[0-9]*|\.[0-9]+)' FROM numtext
)
SELECT source_table, column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE raw IS NOT NULL AND trim(raw, ' ') <> '') AS nonblank,
       count(*) FILTER (WHERE t IS NOT NULL AND (NOT regexp_full_match(t, pat)
                           OR column_name = 'tot_benes' AND TRY_CAST(t AS INTEGER) IS NULL)) AS malformed
FROM per_value GROUP BY source_table, column_name
