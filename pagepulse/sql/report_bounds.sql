-- Twelve report windows per request.
WITH h AS (SELECT request_id, date_trunc('hour', received_at AT TIME ZONE 'UTC') AS H FROM query_requests),
i AS (SELECT range AS i FROM range(0, 6))
SELECT request_id, 'a1' AS report, H - to_hours(7 - i) AS time_start, H - to_hours(6 - i) AS time_end FROM h, i
UNION ALL
SELECT request_id, 'a2', H - to_hours(12 - i), H - to_hours(6 - i) FROM h, i
