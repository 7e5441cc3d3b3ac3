-- The 50 titles that most other domains have and a domain lacks.
WITH held AS (SELECT DISTINCT domain, page_title FROM page_creates WHERE page_title IS NOT NULL),
titles AS (SELECT page_title, count(*) AS domains FROM held GROUP BY page_title),
lacking AS (
  SELECT d.domain, t.page_title, t.domains
  FROM (SELECT DISTINCT domain FROM page_creates) d CROSS JOIN titles t
  WHERE NOT EXISTS (FROM held h WHERE h.domain = d.domain AND h.page_title = t.page_title))
SELECT domain, CAST(row_number() OVER (PARTITION BY domain ORDER BY domains DESC, page_title) AS INTEGER) AS rank, page_title, domains
FROM lacking QUALIFY rank <= 50
