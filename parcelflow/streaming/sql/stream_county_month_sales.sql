-- uses: pulls
SELECT county_or_parish, strftime(close_date, '%Y-%m') AS year_month, count(*) AS sale_count,
       sum(close_price) AS volume
FROM (
    SELECT * FROM pulls
    WHERE dataset = 'sold' AND listing_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing_key ORDER BY loaded_at DESC, row_id DESC) = 1
)
WHERE property_type = 'Residential' AND close_price > 0 AND close_date IS NOT NULL AND county_or_parish IS NOT NULL
GROUP BY ALL
