-- Number of event rows, repeats included.
SELECT count(*) AS count FROM page_creates
