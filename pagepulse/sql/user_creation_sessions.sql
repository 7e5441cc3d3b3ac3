-- Sessions of named users split by gaps over thirty minutes.
WITH stamps AS (
  SELECT user_id, user_text, date, count(*) AS rows FROM page_creates WHERE user_id <> 0
  GROUP BY user_id, user_text, date),
marked AS (
  SELECT *, CASE WHEN lag(date) OVER w IS NULL OR date - lag(date) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
  FROM stamps WINDOW w AS (PARTITION BY user_id, user_text ORDER BY date)),
numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY user_id, user_text ORDER BY date ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, user_text, min(date) AS session_start, max(date) AS session_end, sum(rows) AS pages
FROM numbered GROUP BY user_id, user_text, session
