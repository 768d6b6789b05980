recorded AS (SELECT max(value) FILTER (WHERE key = 'state_filters') AS recorded_scope FROM load_metadata)
SELECT 'FL,GA' AS requested_scope, recorded_scope,
       recorded_scope IS NULL OR recorded_scope = 'FL,GA' AS allowed, 'FL-GA' AS scope_tag
FROM recorded
