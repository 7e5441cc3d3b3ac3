-- Bot event rows per domain; domains without bot rows are absent.
SELECT domain, count(*) AS created_by_bots FROM page_creates WHERE user_is_bot GROUP BY domain
