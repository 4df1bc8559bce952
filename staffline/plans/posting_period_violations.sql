-- Postings with real dates that start on or before 2000-01-01 or end on or before their start.
WITH p AS (
  SELECT DISTINCT feed_row_id,
    CASE WHEN regexp_full_match(valid_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(valid_from, '%Y-%m-%d') AS DATE) END AS valid_from,
    CASE WHEN regexp_full_match(valid_till, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(valid_till, '%Y-%m-%d') AS DATE) END AS valid_till
  FROM job_postings)
SELECT feed_row_id, 'starts_too_early' AS rule, valid_from, valid_till FROM p
WHERE valid_from IS NOT NULL AND valid_till IS NOT NULL AND valid_from <= DATE '2000-01-01'
UNION ALL
SELECT feed_row_id, 'ends_not_after_start', valid_from, valid_till FROM p
WHERE valid_from IS NOT NULL AND valid_till IS NOT NULL AND valid_till <= valid_from
