per_row AS (
    SELECT src_file, malformed_count,
           CASE WHEN rndrg_prvdr_state_abrvtn IS NULL OR rndrg_prvdr_state_abrvtn NOT IN ('FL', 'GA') THEN 'out_of_scope'
                WHEN rndrg_npi IS NULL OR hcpcs_cd IS NULL OR rndrg_prvdr_zip5 IS NULL THEN 'missing_key' END AS reason
    FROM cleaned
),
per_file AS (
    SELECT src_file AS file_path, count(*) AS rows_read,
           count(*) FILTER (WHERE reason IS NULL) AS rows_kept,
           count(*) FILTER (WHERE reason = 'out_of_scope') AS out_of_scope,
           count(*) FILTER (WHERE reason = 'missing_key') AS missing_key,
           sum(malformed_count) AS malformed_values
    FROM per_row GROUP BY src_file
)
SELECT f.file_path,
       CASE WHEN NOT f.is_zip THEN 'csv'
            WHEN list_filter(f.member_names, lambda m: lower(m) LIKE '%.csv')[1] IS NOT NULL THEN 'member'
            ELSE 'error' END AS outcome,
       CASE WHEN f.is_zip THEN list_filter(f.member_names, lambda m: lower(m) LIKE '%.csv')[1] END AS chosen_member,
       coalesce(p.rows_read, 0) AS rows_read, coalesce(p.rows_kept, 0) AS rows_kept,
       coalesce(p.out_of_scope, 0) AS out_of_scope, coalesce(p.missing_key, 0) AS missing_key,
       CAST(coalesce(p.malformed_values, 0) AS BIGINT) AS malformed_values
FROM landing_files f LEFT JOIN per_file p USING (file_path)
