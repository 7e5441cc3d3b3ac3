-- Rows dated at or after H - 7h for as_of 2026-03-09 03:30:00.
SELECT seq, date, domain, page_id, page_title, url, user_id, user_is_bot, user_text, hour_of_day
FROM page_creates WHERE date >= TIMESTAMPTZ '2026-03-08 20:00:00+00'
