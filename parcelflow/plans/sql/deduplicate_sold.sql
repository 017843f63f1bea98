-- uses: sales
SELECT row_id, listing_key, file_month, close_date, close_price,
       CASE WHEN listing_key IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY listing_key) END AS rows_merged
FROM sales
QUALIFY listing_key IS NULL
    OR row_number() OVER (PARTITION BY listing_key ORDER BY loaded_at DESC, row_id DESC) = 1
