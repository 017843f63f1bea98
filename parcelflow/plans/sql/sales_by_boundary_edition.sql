-- uses: sales, boundary_features as shapes, containing_shapes
SELECT file_name, feature_no, count(row_id) AS sale_count, median(close_price) AS median_close_price
FROM shapes
LEFT JOIN (SELECT * FROM sales JOIN containing_shapes USING (longitude, latitude)) USING (shape_id)
WHERE (properties ->> '$.DistrictType') = 'Unified'
GROUP BY ALL
