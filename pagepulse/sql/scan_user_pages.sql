-- The stored user pages as they are.
SELECT user_id, user_text, url, date, seq, batch_id FROM user_pages
