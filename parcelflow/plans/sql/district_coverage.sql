-- uses: sales, unified_at
WITH joined AS (SELECT * FROM sales LEFT JOIN unified_at USING (longitude, latitude))
SELECT
    (SELECT count(*) FROM school_districts) AS districts,
    (SELECT count(*) FROM school_districts WHERE district_type = 'Unified') AS unified_districts,
    (SELECT count(*) FROM sales) AS input_rows,
    (SELECT count(*) FROM sales WHERE longitude IS NOT NULL AND latitude IS NOT NULL) AS rows_with_coordinates,
    (SELECT count(*) FROM joined) AS joined_rows,
    (SELECT count(school_district_name) FROM joined) AS matched_rows,
    (SELECT count(*) FROM (SELECT row_id FROM joined GROUP BY row_id HAVING count(*) > 1)) AS overlap_rows
