-- uses: sales, unified_at
SELECT district_id, strftime(close_date, '%Y-%m') AS year_month, school_district_name,
       count(*) AS sale_count, sum(close_price) AS volume
FROM sales JOIN unified_at USING (longitude, latitude)
WHERE close_price > 0 AND close_date IS NOT NULL
GROUP BY ALL
