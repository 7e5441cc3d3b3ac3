-- Rows, distinct events, repeats and exact copies per domain.
SELECT domain, count(*) AS rows,
       count(DISTINCT (user_id, date, url, page_id)) AS events,
       count(*) - count(DISTINCT (user_id, date, url, page_id)) AS repeated,
       count(*) - count(DISTINCT (seq, date, domain, page_id, page_title, url, user_id, user_is_bot, user_text, hour_of_day)) AS exact_copies
FROM page_creates GROUP BY domain
