-- Countries kept by the load of the place feed with load date 2025-07-01: the first valid row per name.
WITH f AS (SELECT DISTINCT * FROM place_feed),
ok AS (SELECT *, CASE WHEN length(country) > 100 THEN substr(country, 1, 100) ELSE country END AS stored
       FROM f WHERE country IS NOT NULL AND length(rtrim(country, ' ')) <= 100),
firsts AS (SELECT *, row_number() OVER (PARTITION BY stored ORDER BY received_at, feed_row_id) AS rn FROM ok)
SELECT CAST(row_number() OVER (ORDER BY received_at, feed_row_id) AS SMALLINT) AS country_id, stored AS country,
       DATE '2025-07-01' AS record_ts
FROM firsts WHERE rn = 1
