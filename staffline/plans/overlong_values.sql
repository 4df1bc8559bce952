-- Feed values longer than their stored column allows once trailing spaces are dropped.
WITH v AS (
  SELECT 'recruiter_feed' AS table_name, feed_row_id, 'first_name' AS column_name, first_name AS value, 20 AS lim FROM recruiter_feed
  UNION ALL SELECT 'recruiter_feed', feed_row_id, 'last_name', last_name, 20 FROM recruiter_feed
  UNION ALL SELECT 'place_feed', feed_row_id, 'city', city, 100 FROM place_feed
  UNION ALL SELECT 'place_feed', feed_row_id, 'country', country, 100 FROM place_feed
  UNION ALL SELECT 'service_feed', feed_row_id, 'service_name', service_name, 40 FROM service_feed
  UNION ALL SELECT 'company_feed', feed_row_id, 'company_name', company_name, 200 FROM company_feed
  UNION ALL SELECT 'code_values', feed_row_id, 'code_value', code_value,
    CASE code_type WHEN 'seniority_level' THEN 20 WHEN 'job_category' THEN 100 WHEN 'application_status' THEN 50 END
    FROM code_values
  UNION ALL SELECT 'job_postings', feed_row_id, 'job_name', job_name, 200 FROM job_postings
  UNION ALL SELECT 'job_postings', feed_row_id, 'compensation', compensation, 20 FROM job_postings
  UNION ALL SELECT 'candidate_feed', feed_row_id, 'first_name', first_name, 20 FROM candidate_feed
  UNION ALL SELECT 'candidate_feed', feed_row_id, 'last_name', last_name, 20 FROM candidate_feed
  UNION ALL SELECT 'candidate_feed', feed_row_id, 'phone', phone, 12 FROM candidate_feed
  UNION ALL SELECT 'candidate_feed', feed_row_id, 'email', email, 60 FROM candidate_feed
  UNION ALL SELECT 'candidate_feed', feed_row_id, 'education', education, 100 FROM candidate_feed
  UNION ALL SELECT 'candidate_feed', feed_row_id, 'skills', skills, 200 FROM candidate_feed
  UNION ALL SELECT 'candidate_feed', feed_row_id, 'experience', experience, 200 FROM candidate_feed)
SELECT DISTINCT table_name, feed_row_id, column_name, CAST(length(value) AS INTEGER) AS length FROM v
WHERE value IS NOT NULL AND lim IS NOT NULL AND length(rtrim(value, ' ')) > lim
