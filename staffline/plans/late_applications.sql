-- Application events delivered more than seven days after the candidate applied.
SELECT DISTINCT feed_row_id, application_date, received_at,
  CAST(floor(date_diff('microsecond', application_date, received_at) / 86400000000.0) AS INTEGER) AS delay_days
FROM application_feed
WHERE application_date IS NOT NULL AND received_at > application_date + INTERVAL 7 DAY
