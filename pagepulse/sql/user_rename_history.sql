-- User ids seen under two or more names, per name first and last seq.
WITH bag AS (
  SELECT user_id, user_text, seq FROM page_creates WHERE user_id <> 0
  UNION ALL SELECT user_id, user_text, seq FROM user_pages WHERE user_id <> 0),
multi AS (SELECT user_id FROM bag GROUP BY user_id HAVING count(DISTINCT user_text) >= 2)
SELECT user_id, user_text, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS rows
FROM bag WHERE user_id IN (SELECT user_id FROM multi) GROUP BY user_id, user_text
