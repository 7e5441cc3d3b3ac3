-- One row per (user_id, date, url): the name of the greatest seq, ties by greatest name.
SELECT user_id, arg_max(user_text, (seq, user_text)) AS user_text, url, date, max(seq) AS seq
FROM page_creates GROUP BY user_id, date, url
