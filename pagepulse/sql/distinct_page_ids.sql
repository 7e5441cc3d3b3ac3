-- Every page id.
SELECT DISTINCT page_id FROM page_creates
