-- Hour of day of every row, as a number and as two-digit text.
SELECT seq, date, CAST(hour(date AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       lpad(CAST(hour(date AT TIME ZONE 'UTC') AS VARCHAR), 2, '0') AS hour_text
FROM page_creates
