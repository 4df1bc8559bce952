-- Phone (trailing spaces dropped), e-mail and name|birth keys shared by several registrations.
WITH c AS (SELECT DISTINCT * FROM candidate_feed),
k AS (
  SELECT 'phone' AS key_name, rtrim(phone, ' ') AS key_value FROM c WHERE phone IS NOT NULL
  UNION ALL SELECT 'email', email FROM c WHERE email IS NOT NULL
  UNION ALL SELECT 'name_birth', first_name || '|' || last_name || '|' || birth_date FROM c
  WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND birth_date IS NOT NULL)
SELECT key_name, key_value, count(*) AS rows FROM k GROUP BY key_name, key_value HAVING count(*) > 1
