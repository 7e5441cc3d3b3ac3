-- Event rows per user name.
SELECT user_text, count(*) AS count FROM page_creates GROUP BY user_text
