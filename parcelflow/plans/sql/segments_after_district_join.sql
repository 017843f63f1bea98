-- uses: sales, unified_at
WITH joined AS (
    SELECT * FROM sales LEFT JOIN unified_at USING (longitude, latitude)
), segmented AS (
    SELECT 'type' AS segment_by, property_sub_type AS segment, * FROM joined
    UNION ALL
    SELECT 'county', county_or_parish, * FROM joined
)
SELECT
    segment_by, segment, count(close_price) AS sale_count,
    median(close_price) AS median_close_price, median(price_per_sqft) AS median_price_per_sqft,
    median(days_on_market) AS median_days_on_market, median(price_ratio) AS median_price_ratio,
    CASE WHEN segment_by = 'county' THEN
        row_number() OVER (PARTITION BY segment_by ORDER BY median(close_price) DESC NULLS LAST, segment)
    END::INT AS price_rank
FROM segmented
WHERE segment IS NOT NULL
GROUP BY segment_by, segment
