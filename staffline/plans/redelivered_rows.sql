-- Rows, distinct delivery ids and extra copies per feed.
WITH r AS (
  SELECT 'recruiter_feed' AS table_name, count(*) AS rows, count(DISTINCT feed_row_id) AS distinct_ids FROM recruiter_feed
  UNION ALL SELECT 'place_feed', count(*), count(DISTINCT feed_row_id) FROM place_feed
  UNION ALL SELECT 'service_feed', count(*), count(DISTINCT feed_row_id) FROM service_feed
  UNION ALL SELECT 'company_feed', count(*), count(DISTINCT feed_row_id) FROM company_feed
  UNION ALL SELECT 'code_values', count(*), count(DISTINCT feed_row_id) FROM code_values
  UNION ALL SELECT 'job_postings', count(*), count(DISTINCT feed_row_id) FROM job_postings
  UNION ALL SELECT 'candidate_feed', count(*), count(DISTINCT feed_row_id) FROM candidate_feed
  UNION ALL SELECT 'service_orders', count(*), count(DISTINCT feed_row_id) FROM service_orders
  UNION ALL SELECT 'application_feed', count(*), count(DISTINCT feed_row_id) FROM application_feed
  UNION ALL SELECT 'interview_feed', count(*), count(DISTINCT feed_row_id) FROM interview_feed
  UNION ALL SELECT 'offer_feed', count(*), count(DISTINCT feed_row_id) FROM offer_feed)
SELECT table_name, CAST(rows AS BIGINT) AS rows, CAST(distinct_ids AS BIGINT) AS distinct_ids,
       CAST(rows - distinct_ids AS BIGINT) AS extra_copies FROM r
