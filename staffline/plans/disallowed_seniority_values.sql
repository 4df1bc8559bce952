-- Seniority code values outside junior, middle, senior, intern (exact, case-sensitive).
SELECT DISTINCT feed_row_id, code_value FROM code_values
WHERE code_type = 'seniority_level' AND code_value IS NOT NULL
  AND code_value NOT IN ('junior', 'middle', 'senior', 'intern')
