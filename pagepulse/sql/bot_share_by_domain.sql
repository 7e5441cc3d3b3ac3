-- Share of each domain's distinct urls created by bots.
SELECT domain, count(DISTINCT url) AS urls, count(DISTINCT url) FILTER (WHERE user_is_bot) AS bot_urls,
       CAST(count(DISTINCT url) FILTER (WHERE user_is_bot) AS DOUBLE) / count(DISTINCT url) AS share
FROM page_creates GROUP BY domain
