-- Every unmatched sale is measured against every edge.
-- uses: sales, unified_at
WITH unmatched AS (
    SELECT row_id, longitude AS x, latitude AS y
    FROM sales ANTI JOIN unified_at USING (longitude, latitude)
    WHERE latitude > 0 AND latitude <= 90 AND longitude >= -180 AND longitude < 0
), projected AS (
    SELECT *, least(greatest(
        ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / nullif((x2 - x1) ^ 2 + (y2 - y1) ^ 2, 0), 0
    ), 1) AS t
    FROM unmatched, shape_edges
    WHERE shape_id IN (SELECT district_id FROM school_districts WHERE district_type = 'Unified')
), distances AS (
    SELECT row_id, shape_id, min(sqrt((x - x1 - t * (x2 - x1)) ^ 2 + (y - y1 - t * (y2 - y1)) ^ 2)) AS distance
    FROM projected
    GROUP BY ALL
), nearest AS (
    SELECT row_id, min(shape_id) AS district_id, min(distance) AS distance
    FROM (SELECT * FROM distances QUALIFY distance <= min(distance) OVER (PARTITION BY row_id) + 1e-9)
    GROUP BY ALL
)
SELECT row_id, district_id, district_name AS school_district_name,
       CASE WHEN distance < 1e-9 THEN 0 ELSE distance END AS distance_deg
FROM unmatched LEFT JOIN nearest USING (row_id) LEFT JOIN school_districts USING (district_id)
