per_file AS (
    SELECT l.rndrg_npi, l.hcpcs_cd, l.place_of_srvc, l.src_file, count(*) AS n,
           max(f.received_at) AS received_at
    FROM lines l LEFT JOIN landing_files f ON f.file_path = l.src_file
    GROUP BY ALL
)
SELECT rndrg_npi, hcpcs_cd, place_of_srvc, count(*) AS files, sum(n) AS lines,
       arg_max(src_file, (received_at, src_file)) AS latest_file,
       max(received_at) AS latest_received_at
FROM per_file GROUP BY rndrg_npi, hcpcs_cd, place_of_srvc HAVING count(*) >= 2
