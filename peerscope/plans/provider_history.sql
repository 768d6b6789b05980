arrivals AS (
    SELECT src_file, src_received_at FROM provider_service_raw
    UNION SELECT src_file, src_received_at FROM provider_service_legacy
),
picked AS (
    SELECT rndrg_npi, rndrg_prvdr_last_org_name, rndrg_prvdr_first_name, rndrg_prvdr_crdntl, rndrg_prvdr_type,
           src_received_at AS valid_from
    FROM (SELECT *, row_number() OVER (
                PARTITION BY rndrg_npi, src_received_at
                ORDER BY rndrg_prvdr_last_org_name ASC NULLS LAST,
                rndrg_prvdr_first_name ASC NULLS LAST,
                rndrg_prvdr_crdntl ASC NULLS LAST,
                rndrg_prvdr_type ASC NULLS LAST) AS rn
          FROM lines JOIN arrivals USING (src_file))
    WHERE rn = 1
),
events AS (
    SELECT rndrg_npi, rndrg_prvdr_last_org_name, rndrg_prvdr_first_name, rndrg_prvdr_crdntl, rndrg_prvdr_type,
           CAST(NULL AS TIMESTAMPTZ) AS valid_from FROM prior_providers
    UNION ALL SELECT * FROM picked
),
compared AS (
    SELECT *, lag(ROW(rndrg_prvdr_last_org_name, rndrg_prvdr_first_name, rndrg_prvdr_crdntl, rndrg_prvdr_type)) OVER by_time AS before,
           row_number() OVER by_time AS place
    FROM events WINDOW by_time AS (PARTITION BY rndrg_npi ORDER BY valid_from NULLS FIRST)
),
opened AS (
    SELECT * FROM compared
    WHERE place = 1 OR ROW(rndrg_prvdr_last_org_name, rndrg_prvdr_first_name, rndrg_prvdr_crdntl, rndrg_prvdr_type) IS DISTINCT FROM before
)
SELECT rndrg_npi, CAST(row_number() OVER by_time AS INTEGER) AS version,
       rndrg_prvdr_last_org_name, rndrg_prvdr_first_name, rndrg_prvdr_crdntl, rndrg_prvdr_type,
       valid_from, lead(valid_from) OVER by_time AS valid_to
FROM opened WINDOW by_time AS (PARTITION BY rndrg_npi ORDER BY valid_from NULLS FIRST)
