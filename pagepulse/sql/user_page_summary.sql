-- Per name: first id, row count and titles in seq order.
SELECT user_text, arg_min(user_id, (seq, user_id)) AS user_id, count(*) AS count,
       list(page_title ORDER BY seq, page_title NULLS FIRST) AS titles
FROM page_creates GROUP BY user_text
