-- Hours with at least 10 new pages of a domain and over 3 times its hourly mean of the 24 hours before.
WITH hourly AS (SELECT date_trunc('hour', date) AS hour_start, domain, count(*) AS n FROM page_creates GROUP BY ALL),
sums AS (
  SELECT h.hour_start, h.domain, any_value(h.n) AS n, coalesce(sum(p.n), 0) AS previous_day
  FROM hourly h LEFT JOIN hourly p ON p.domain = h.domain
    AND p.hour_start < h.hour_start AND p.hour_start >= h.hour_start - INTERVAL 24 HOUR
  GROUP BY h.hour_start, h.domain)
SELECT hour_start, domain, n AS count, previous_day FROM sums WHERE n >= 10 AND 24 * n > 3 * previous_day
