-- uses: sales
SELECT
    cells_per_degree, floor(longitude * cells_per_degree)::BIGINT AS cell_x,
    floor(latitude * cells_per_degree)::BIGINT AS cell_y, count(*) AS sale_count,
    median(close_price) AS median_close_price, median(price_per_sqft) AS median_price_per_sqft
FROM (SELECT *, unnest([4, 16, 64]) AS cells_per_degree FROM sales)
WHERE close_price > 0 AND living_area > 0
    AND latitude > 0 AND latitude <= 90 AND longitude >= -180 AND longitude < 0
GROUP BY ALL
