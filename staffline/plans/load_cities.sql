-- Cities kept by the load with load date 2025-07-01: the country resolved by upper-cased name, first row per (city, country).
WITH f AS (SELECT DISTINCT * FROM place_feed),
cok AS (SELECT *, CASE WHEN length(country) > 100 THEN substr(country, 1, 100) ELSE country END AS stored
        FROM f WHERE country IS NOT NULL AND length(rtrim(country, ' ')) <= 100),
cfirst AS (SELECT *, row_number() OVER (PARTITION BY stored ORDER BY received_at, feed_row_id) AS rn FROM cok),
country AS (SELECT row_number() OVER (ORDER BY received_at, feed_row_id) AS country_id, stored AS country
            FROM cfirst WHERE rn = 1),
by_name AS (SELECT upper(country) AS k, min(country_id) AS country_id, count(*) AS n FROM country GROUP BY upper(country)),
rows AS (SELECT f.*, b.country_id,
           CASE WHEN length(f.city) > 100 THEN substr(f.city, 1, 100) ELSE f.city END AS stored_city
         FROM f JOIN by_name b ON upper(f.country) = b.k AND b.n = 1
         WHERE f.city IS NOT NULL AND length(rtrim(f.city, ' ')) <= 100),
firsts AS (SELECT *, row_number() OVER (PARTITION BY stored_city, country_id ORDER BY received_at, feed_row_id) AS rn
           FROM rows)
SELECT CAST(row_number() OVER (ORDER BY received_at, feed_row_id) AS INTEGER) AS city_id, stored_city AS city,
       CAST(country_id AS SMALLINT) AS country_id, DATE '2025-07-01' AS record_ts
FROM firsts WHERE rn = 1
