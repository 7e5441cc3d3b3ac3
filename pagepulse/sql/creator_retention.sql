-- Accounts by the day of their first creation, counted on each day they create pages.
WITH active AS (
  SELECT DISTINCT user_id, CAST(date AS DATE) AS day
  FROM (SELECT user_id, date FROM page_creates UNION ALL SELECT user_id, date FROM user_pages) WHERE user_id <> 0),
cohorts AS (SELECT user_id, min(day) AS cohort_day FROM active GROUP BY user_id),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY cohort_day)
SELECT cohort_day, day - cohort_day AS days_later, count(*) AS creators, any_value(cohort_size) AS cohort_size
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_day) GROUP BY cohort_day, day
