-- Application statuses kept by the load with load date 2025-07-01: first row per exact value.
WITH f AS (SELECT DISTINCT * FROM code_values WHERE code_type = 'application_status'),
ok AS (SELECT *, CASE WHEN length(code_value) > 50 THEN substr(code_value, 1, 50) ELSE code_value END AS stored
       FROM f WHERE code_value IS NOT NULL AND length(rtrim(code_value, ' ')) <= 50),
firsts AS (SELECT *, row_number() OVER (PARTITION BY stored ORDER BY received_at, feed_row_id) AS rn FROM ok)
SELECT CAST(row_number() OVER (ORDER BY received_at, feed_row_id) AS SMALLINT) AS application_status_id,
       stored AS status_name, DATE '2025-07-01' AS record_ts
FROM firsts WHERE rn = 1
