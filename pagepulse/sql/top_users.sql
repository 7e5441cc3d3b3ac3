-- The twenty busiest user names, ties by name.
SELECT CAST(row_number() OVER (ORDER BY count DESC, user_text ASC) AS INTEGER) AS rank, user_text, count
FROM (SELECT user_text, count(*) AS count FROM page_creates GROUP BY user_text)
ORDER BY count DESC, user_text ASC LIMIT 20
