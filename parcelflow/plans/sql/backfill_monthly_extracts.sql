-- uses: feed_months, fetched
SELECT feed, file_month, count(page_id) AS records, count(DISTINCT listing_key) AS listing_keys
FROM feed_months LEFT JOIN fetched USING (feed, file_month)
GROUP BY ALL
