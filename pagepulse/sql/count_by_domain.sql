-- Event rows per domain.
SELECT domain, count(*) AS count FROM page_creates GROUP BY domain
