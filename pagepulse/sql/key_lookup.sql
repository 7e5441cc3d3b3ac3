-- Resolved user-page rows of user 0, in key order.
SELECT user_id, arg_max(user_text, (seq, user_text)) AS user_text, url, date
FROM page_creates WHERE user_id = 0 GROUP BY user_id, date, url ORDER BY date, url
