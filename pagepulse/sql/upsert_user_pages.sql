-- Stored user pages merged with the event history, latest name per key.
SELECT user_id, arg_max(user_text, (seq, user_text)) AS user_text, url, date, max(seq) AS seq
FROM (SELECT user_id, user_text, url, date, seq FROM user_pages
      UNION ALL SELECT user_id, user_text, url, date, seq FROM page_creates)
GROUP BY user_id, date, url
