-- Each feed page once. Its body is null unless the page is good.
SELECT
    * EXCLUDE (body_json),
    CASE WHEN http_status = 200 AND json_valid(body_json) AND regexp_matches(body_json, '^\s*\{')
         THEN body_json END AS body
FROM (SELECT DISTINCT * FROM feed_pages)
