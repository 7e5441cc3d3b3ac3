-- The set of (page_id, url).
SELECT DISTINCT page_id, url FROM page_creates
