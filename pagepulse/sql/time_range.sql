-- Resolved user-page rows dated in an inclusive range.
SELECT user_id, arg_max(user_text, (seq, user_text)) AS user_text, url, date
FROM page_creates
WHERE date BETWEEN TIMESTAMPTZ '2026-03-09 20:00:00+00' AND TIMESTAMPTZ '2026-03-10 10:00:00+00'
GROUP BY user_id, date, url
