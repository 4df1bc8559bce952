-- Seniority levels kept by the load with load date 2025-07-01: allowed values only, first row per value.
WITH f AS (SELECT DISTINCT * FROM code_values WHERE code_type = 'seniority_level'),
ok AS (SELECT * FROM f WHERE code_value IN ('junior', 'middle', 'senior', 'intern')),
firsts AS (SELECT *, row_number() OVER (PARTITION BY code_value ORDER BY received_at, feed_row_id) AS rn FROM ok)
SELECT CAST(row_number() OVER (ORDER BY received_at, feed_row_id) AS SMALLINT) AS job_seniority_id,
       code_value AS seniority_level, DATE '2025-07-01' AS record_ts
FROM firsts WHERE rn = 1
