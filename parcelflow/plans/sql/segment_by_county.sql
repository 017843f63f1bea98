-- uses: sales
SELECT
    county_or_parish, count(close_price) AS sale_count,
    median(close_price) AS median_close_price, median(price_per_sqft) AS median_price_per_sqft,
    median(days_on_market) AS median_days_on_market, median(price_ratio) AS median_price_ratio,
    row_number() OVER (ORDER BY median(close_price) DESC NULLS LAST, county_or_parish)::INT AS price_rank
FROM sales
WHERE county_or_parish IS NOT NULL
GROUP BY county_or_parish
