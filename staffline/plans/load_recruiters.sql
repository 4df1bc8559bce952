-- Recruiters kept by the load with load date 2025-07-01 and domain example.com: first valid row per generated e-mail.
WITH f AS (SELECT DISTINCT * FROM recruiter_feed),
cut AS (SELECT *,
          CASE WHEN length(first_name) > 20 THEN substr(first_name, 1, 20) ELSE first_name END AS f_name,
          CASE WHEN length(last_name) > 20 THEN substr(last_name, 1, 20) ELSE last_name END AS l_name
        FROM f WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND additional_service_provider IS NOT NULL
          AND length(rtrim(first_name, ' ')) <= 20 AND length(rtrim(last_name, ' ')) <= 20),
mail AS (SELECT *, lower(f_name) || '.' || lower(l_name) || '@example.com' AS email FROM cut),
ok AS (SELECT * FROM mail WHERE length(rtrim(email, ' ')) <= 60),
firsts AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY received_at, feed_row_id) AS rn FROM ok)
SELECT CAST(row_number() OVER (ORDER BY received_at, feed_row_id) AS SMALLINT) AS recruiter_id,
       f_name AS first_name, l_name AS last_name, email, additional_service_provider, DATE '2025-07-01' AS record_ts
FROM firsts WHERE rn = 1
