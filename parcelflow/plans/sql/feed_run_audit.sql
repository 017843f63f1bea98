-- uses: opened_pages
SELECT
    run_id, feed, request_month,
    count(*) AS pages,
    count(*) - count(body) AS bad_pages,
    coalesce(sum(json_array_length(body, '$.value')), 0)::BIGINT AS records,
    max(page_no) AS last_page_no,
    count(*) = count(body)
        AND list(page_no::BIGINT ORDER BY page_no) = generate_series(1, count(*))
        AND NOT arg_max(list_contains(json_keys(body), '@odata.nextLink'), page_no) AS is_complete
FROM opened_pages
GROUP BY run_id, feed, request_month
