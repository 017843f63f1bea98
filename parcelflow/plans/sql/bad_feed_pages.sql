-- uses: opened_pages
SELECT * EXCLUDE (body), CASE WHEN http_status = 200 THEN 'unreadable' ELSE 'failed' END AS problem
FROM opened_pages
WHERE body IS NULL
