-- Text dates that are not real calendar dates written exactly yyyy-MM-dd.
WITH d AS (
  SELECT 'job_postings' AS table_name, feed_row_id, 'valid_from' AS column_name, valid_from AS value FROM job_postings
  UNION ALL SELECT 'job_postings', feed_row_id, 'valid_till', valid_till FROM job_postings
  UNION ALL SELECT 'candidate_feed', feed_row_id, 'birth_date', birth_date FROM candidate_feed
  UNION ALL SELECT 'service_orders', feed_row_id, 'candidate_birth_date', candidate_birth_date FROM service_orders
  UNION ALL SELECT 'application_feed', feed_row_id, 'candidate_birth_date', candidate_birth_date FROM application_feed
  UNION ALL SELECT 'interview_feed', feed_row_id, 'candidate_birth_date', candidate_birth_date FROM interview_feed
  UNION ALL SELECT 'interview_feed', feed_row_id, 'interview_date', interview_date FROM interview_feed
  UNION ALL SELECT 'offer_feed', feed_row_id, 'candidate_birth_date', candidate_birth_date FROM offer_feed
  UNION ALL SELECT 'offer_feed', feed_row_id, 'valid_till', valid_till FROM offer_feed)
SELECT DISTINCT table_name, feed_row_id, column_name, value FROM d
WHERE value IS NOT NULL
  AND NOT (regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(value, '%Y-%m-%d') IS NOT NULL)
