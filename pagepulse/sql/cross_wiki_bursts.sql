-- Titles created on at least five domains within 24 hours, with the earliest of their widest spans.
WITH starts AS (SELECT DISTINCT page_title, date AS burst_start FROM page_creates WHERE page_title IS NOT NULL),
spans AS (
  SELECT s.page_title, s.burst_start, count(DISTINCT p.domain) AS domains,
         count(DISTINCT (p.user_id, p.user_text)) AS creators
  FROM starts s JOIN page_creates p ON p.page_title = s.page_title
    AND p.date >= s.burst_start AND p.date < s.burst_start + INTERVAL 24 HOUR
  GROUP BY ALL)
SELECT page_title, burst_start, domains, creators FROM spans WHERE domains >= 5
QUALIFY row_number() OVER (PARTITION BY page_title ORDER BY domains DESC, burst_start) = 1
