-- Rows created by bot accounts.
SELECT seq, date, domain, page_id, page_title, url, user_id, user_is_bot, user_text, hour_of_day
FROM page_creates WHERE user_is_bot
