-- Companies kept by the load with load date 2025-07-01: the first valid row per exact name.
WITH f AS (SELECT DISTINCT * FROM company_feed),
ok AS (SELECT *, CASE WHEN length(company_name) > 200 THEN substr(company_name, 1, 200) ELSE company_name END AS stored
       FROM f WHERE company_name IS NOT NULL AND length(rtrim(company_name, ' ')) <= 200),
firsts AS (SELECT *, row_number() OVER (PARTITION BY stored ORDER BY received_at, feed_row_id) AS rn FROM ok)
SELECT CAST(row_number() OVER (ORDER BY received_at, feed_row_id) AS INTEGER) AS company_id, stored AS company_name,
       DATE '2025-07-01' AS record_ts
FROM firsts WHERE rn = 1
