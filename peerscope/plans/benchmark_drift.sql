SELECT coalesce(s.rndrg_prvdr_type, f.rndrg_prvdr_type) AS rndrg_prvdr_type,
       coalesce(s.hcpcs_cd, f.hcpcs_cd) AS hcpcs_cd,
       CASE WHEN s.hcpcs_cd IS NULL THEN 'new' WHEN f.hcpcs_cd IS NULL THEN 'dropped'
            WHEN s.peer_avg_markup_ratio IS NOT DISTINCT FROM f.peer_avg_markup_ratio
             AND s.peer_row_count IS NOT DISTINCT FROM f.peer_row_count THEN 'same'
            ELSE 'changed' END AS status,
       s.peer_avg_markup_ratio AS stored_markup, f.peer_avg_markup_ratio AS fresh_markup,
       f.peer_avg_markup_ratio - s.peer_avg_markup_ratio AS markup_change,
       s.peer_row_count AS stored_count, f.peer_row_count AS fresh_count
FROM prior_benchmarks s FULL OUTER JOIN benchmarks_by_provider f
  ON s.rndrg_prvdr_type = f.rndrg_prvdr_type AND s.hcpcs_cd = f.hcpcs_cd
