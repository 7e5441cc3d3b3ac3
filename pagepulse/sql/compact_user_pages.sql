-- One current row per key of the stored user pages.
SELECT user_id, arg_max(user_text, (seq, user_text, batch_id)) AS user_text, url, date,
       max(seq) AS seq, arg_max(batch_id, (seq, user_text, batch_id)) AS batch_id
FROM user_pages GROUP BY user_id, date, url
