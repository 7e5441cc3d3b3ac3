-- Number of resolved user-page keys in an inclusive range.
SELECT count(*) AS count FROM (
  SELECT DISTINCT user_id, date, url FROM page_creates
  WHERE date BETWEEN TIMESTAMPTZ '2026-03-09 20:00:00+00' AND TIMESTAMPTZ '2026-03-10 10:00:00+00')
