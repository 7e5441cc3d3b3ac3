-- Distinct accounts and urls of each domain in the week that ends with each day.
WITH days AS (
  SELECT CAST(unnest(generate_series(min(date_trunc('day', date)), max(date_trunc('day', date)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM page_creates)
SELECT day, domain, count(DISTINCT user_id) FILTER (user_id <> 0) AS creators, count(DISTINCT url) AS urls
FROM days JOIN page_creates ON CAST(date AS DATE) BETWEEN day - 6 AND day
GROUP BY day, domain
