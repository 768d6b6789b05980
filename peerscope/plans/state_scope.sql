SELECT rndrg_prvdr_state_abrvtn, count(*) AS row_count,
       coalesce(rndrg_prvdr_state_abrvtn IN ('FL', 'GA'), false) AS in_scope
FROM cleaned GROUP BY rndrg_prvdr_state_abrvtn
