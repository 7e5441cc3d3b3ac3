-- Rows of the clock hour starting 2026-03-09 02:00:00.
SELECT seq, date, domain, page_id, page_title, url, user_id, user_is_bot, user_text, hour_of_day
FROM page_creates
WHERE date >= TIMESTAMPTZ '2026-03-09 02:00:00+00' AND date < TIMESTAMPTZ '2026-03-09 03:00:00+00'
