-- Service prices not above 0 and offered pay not above 500.
SELECT DISTINCT 'service_feed' AS table_name, feed_row_id, 'price' AS column_name, price AS value
FROM service_feed WHERE price <= 0
UNION ALL
SELECT DISTINCT 'offer_feed', feed_row_id, 'final_compensation', final_compensation
FROM offer_feed WHERE final_compensation <= 500
