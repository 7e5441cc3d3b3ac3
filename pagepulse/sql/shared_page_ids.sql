-- Page ids with two or more distinct urls.
SELECT page_id, count(DISTINCT url) AS urls, count(DISTINCT domain) AS domains
FROM page_creates GROUP BY page_id HAVING count(DISTINCT url) >= 2
