-- uses: boundary_features as shapes, shape_vertices
WITH labels AS (
    SELECT file_name,
           CASE WHEN bool_or(list_contains(json_keys(properties), 'DistrictName')) THEN 'DistrictName'
                ELSE first(json_keys(properties)[1] ORDER BY feature_no) END AS label
    FROM shapes
    GROUP BY ALL
)
SELECT
    file_name, feature_no, properties ->> label AS school_district_name, crs_name,
    outline ->> '$.type' AS geometry_type,
    count(DISTINCT polygon_no)::INT AS polygons,
    count(*) FILTER (ring_no > 1 AND vertex_no = 1)::INT AS holes,
    count(vertex_no)::INT AS vertices
FROM shapes JOIN labels USING (file_name) LEFT JOIN shape_vertices USING (shape_id)
WHERE (properties ->> '$.DistrictType') = 'Unified'
GROUP BY ALL
