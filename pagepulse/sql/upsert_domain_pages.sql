-- The set of (domain, url).
SELECT DISTINCT domain, url FROM page_creates
