-- Urls created at two or more distinct (date, page_id).
SELECT url, count(*) AS creations, count(DISTINCT page_id) AS page_ids, min(date) AS first_date, max(date) AS last_date
FROM (SELECT DISTINCT url, date, page_id FROM page_creates)
GROUP BY url HAVING count(*) >= 2
