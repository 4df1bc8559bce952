-- NULLs in feed columns that the stored tables require (one row per delivery and column).
SELECT DISTINCT table_name, feed_row_id, column_name FROM (
  SELECT 'recruiter_feed' AS table_name, feed_row_id, unnest([
    CASE WHEN first_name IS NULL THEN 'first_name' END, CASE WHEN last_name IS NULL THEN 'last_name' END,
    CASE WHEN additional_service_provider IS NULL THEN 'additional_service_provider' END]) AS column_name FROM recruiter_feed
  UNION ALL SELECT 'place_feed', feed_row_id, unnest([CASE WHEN city IS NULL THEN 'city' END,
    CASE WHEN country IS NULL THEN 'country' END]) FROM place_feed
  UNION ALL SELECT 'service_feed', feed_row_id, unnest([CASE WHEN service_name IS NULL THEN 'service_name' END,
    CASE WHEN description IS NULL THEN 'description' END, CASE WHEN price IS NULL THEN 'price' END]) FROM service_feed
  UNION ALL SELECT 'company_feed', feed_row_id, unnest([CASE WHEN company_name IS NULL THEN 'company_name' END]) FROM company_feed
  UNION ALL SELECT 'code_values', feed_row_id, unnest([CASE WHEN code_value IS NULL THEN 'code_value' END]) FROM code_values
  UNION ALL SELECT 'job_postings', feed_row_id, unnest([
    CASE WHEN company_name IS NULL THEN 'company_name' END, CASE WHEN recruiter_first_name IS NULL THEN 'recruiter_first_name' END,
    CASE WHEN recruiter_last_name IS NULL THEN 'recruiter_last_name' END, CASE WHEN job_category IS NULL THEN 'job_category' END,
    CASE WHEN job_name IS NULL THEN 'job_name' END, CASE WHEN seniority_level IS NULL THEN 'seniority_level' END,
    CASE WHEN valid_from IS NULL THEN 'valid_from' END, CASE WHEN valid_till IS NULL THEN 'valid_till' END,
    CASE WHEN city IS NULL THEN 'city' END, CASE WHEN description IS NULL THEN 'description' END,
    CASE WHEN requirements IS NULL THEN 'requirements' END, CASE WHEN compensation IS NULL THEN 'compensation' END]) FROM job_postings
  UNION ALL SELECT 'candidate_feed', feed_row_id, unnest([
    CASE WHEN first_name IS NULL THEN 'first_name' END, CASE WHEN last_name IS NULL THEN 'last_name' END,
    CASE WHEN birth_date IS NULL THEN 'birth_date' END, CASE WHEN phone IS NULL THEN 'phone' END,
    CASE WHEN email IS NULL THEN 'email' END, CASE WHEN city IS NULL THEN 'city' END,
    CASE WHEN education IS NULL THEN 'education' END, CASE WHEN skills IS NULL THEN 'skills' END]) FROM candidate_feed
  UNION ALL SELECT 'service_orders', feed_row_id, unnest([
    CASE WHEN service_name IS NULL THEN 'service_name' END, CASE WHEN recruiter_first_name IS NULL THEN 'recruiter_first_name' END,
    CASE WHEN recruiter_last_name IS NULL THEN 'recruiter_last_name' END, CASE WHEN candidate_first_name IS NULL THEN 'candidate_first_name' END,
    CASE WHEN candidate_last_name IS NULL THEN 'candidate_last_name' END,
    CASE WHEN candidate_birth_date IS NULL THEN 'candidate_birth_date' END]) FROM service_orders
  UNION ALL SELECT 'application_feed', feed_row_id, unnest([
    CASE WHEN candidate_first_name IS NULL THEN 'candidate_first_name' END, CASE WHEN candidate_last_name IS NULL THEN 'candidate_last_name' END,
    CASE WHEN candidate_birth_date IS NULL THEN 'candidate_birth_date' END, CASE WHEN company_name IS NULL THEN 'company_name' END,
    CASE WHEN job_name IS NULL THEN 'job_name' END, CASE WHEN seniority_level IS NULL THEN 'seniority_level' END,
    CASE WHEN status_name IS NULL THEN 'status_name' END,
    CASE WHEN application_date IS NULL THEN 'application_date' END]) FROM application_feed
  UNION ALL SELECT 'interview_feed', feed_row_id, unnest([
    CASE WHEN recruiter_first_name IS NULL THEN 'recruiter_first_name' END, CASE WHEN recruiter_last_name IS NULL THEN 'recruiter_last_name' END,
    CASE WHEN company_name IS NULL THEN 'company_name' END, CASE WHEN job_name IS NULL THEN 'job_name' END,
    CASE WHEN seniority_level IS NULL THEN 'seniority_level' END, CASE WHEN candidate_first_name IS NULL THEN 'candidate_first_name' END,
    CASE WHEN candidate_last_name IS NULL THEN 'candidate_last_name' END,
    CASE WHEN candidate_birth_date IS NULL THEN 'candidate_birth_date' END,
    CASE WHEN interview_date IS NULL THEN 'interview_date' END, CASE WHEN results IS NULL THEN 'results' END]) FROM interview_feed
  UNION ALL SELECT 'offer_feed', feed_row_id, unnest([
    CASE WHEN recruiter_first_name IS NULL THEN 'recruiter_first_name' END, CASE WHEN recruiter_last_name IS NULL THEN 'recruiter_last_name' END,
    CASE WHEN company_name IS NULL THEN 'company_name' END, CASE WHEN job_name IS NULL THEN 'job_name' END,
    CASE WHEN seniority_level IS NULL THEN 'seniority_level' END, CASE WHEN candidate_first_name IS NULL THEN 'candidate_first_name' END,
    CASE WHEN candidate_last_name IS NULL THEN 'candidate_last_name' END,
    CASE WHEN candidate_birth_date IS NULL THEN 'candidate_birth_date' END,
    CASE WHEN final_compensation IS NULL THEN 'final_compensation' END, CASE WHEN description IS NULL THEN 'description' END,
    CASE WHEN valid_till IS NULL THEN 'valid_till' END]) FROM offer_feed
) AS found
WHERE column_name IS NOT NULL
