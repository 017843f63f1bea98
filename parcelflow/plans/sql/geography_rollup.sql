-- uses: sales
SELECT
    CASE grouping(county_or_parish, city, postal_code)
        WHEN 7 THEN 'all' WHEN 3 THEN 'county' WHEN 1 THEN 'city' ELSE 'postal_code' END AS geo_level,
    county_or_parish, city, postal_code, count(*) AS row_count,
    median(close_price) AS median_close_price, median(days_on_market) AS median_days_on_market
FROM sales
GROUP BY ROLLUP (county_or_parish, city, postal_code)
HAVING count(*) > 0
