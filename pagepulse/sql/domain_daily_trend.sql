-- Daily rows, distinct urls, bot rows and distinct creators per domain.
SELECT CAST(date AT TIME ZONE 'UTC' AS DATE) AS day, domain, count(*) AS events,
       count(DISTINCT url) AS urls, count(*) FILTER (WHERE user_is_bot) AS bot_events,
       count(DISTINCT (user_id, user_text)) AS creators
FROM page_creates GROUP BY 1, 2
