-- uses: sales, unified_at
WITH labels AS (
    SELECT listing_key, school_district_name
    FROM sales LEFT JOIN unified_at USING (longitude, latitude)
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL
)
SELECT row_id, sales.listing_key, school_district_name
FROM sales LEFT JOIN labels ON sales.listing_key IS NOT DISTINCT FROM labels.listing_key
