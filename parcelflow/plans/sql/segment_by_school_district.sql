-- uses: sales, unified_at
SELECT
    district_id, school_district_name, count(close_price) AS sale_count,
    median(close_price) AS median_close_price, median(price_per_sqft) AS median_price_per_sqft,
    median(days_on_market) AS median_days_on_market, median(price_ratio) AS median_price_ratio
FROM sales JOIN unified_at USING (longitude, latitude)
GROUP BY ALL
