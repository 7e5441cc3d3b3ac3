-- Every row of the twenty busiest user names.
WITH top AS (
  SELECT user_text FROM (SELECT user_text, count(*) AS c FROM page_creates GROUP BY user_text)
  ORDER BY c DESC, user_text ASC LIMIT 20)
SELECT seq, date, domain, page_id, page_title, url, user_id, user_is_bot, user_text, hour_of_day
FROM page_creates WHERE user_text IN (SELECT user_text FROM top)
