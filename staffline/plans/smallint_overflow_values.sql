-- Prices and offered pay outside the 16-bit integer range.
SELECT DISTINCT 'service_feed' AS table_name, feed_row_id, 'price' AS column_name, price AS value
FROM service_feed WHERE price IS NOT NULL AND (price < -32768 OR price > 32767)
UNION ALL
SELECT DISTINCT 'offer_feed', feed_row_id, 'final_compensation', final_compensation
FROM offer_feed WHERE final_compensation IS NOT NULL AND (final_compensation < -32768 OR final_compensation > 32767)
