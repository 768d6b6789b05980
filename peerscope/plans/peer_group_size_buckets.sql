sized AS (
    SELECT CASE WHEN peer_row_count < 10 THEN 'under_10' WHEN peer_row_count < 20 THEN '10_to_19'
                ELSE '20_plus' END AS bucket, peer_row_count
    FROM benchmarks_by_provider
),
names(bucket) AS (VALUES ('under_10'), ('10_to_19'), ('20_plus'))
SELECT n.bucket, count(s.bucket) AS groups, coalesce(sum(s.peer_row_count), 0) AS lines
FROM names n LEFT JOIN sized s USING (bucket) GROUP BY n.bucket
