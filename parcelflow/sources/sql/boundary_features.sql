-- One row per feature of each boundary file.
WITH documents AS (
    SELECT file_name, coalesce(geojson ->> '$.crs.properties.name', 'EPSG:4326') AS crs_name,
           json_extract(geojson, '$.features[*]') AS features
    FROM boundary_files
), numbered AS (
    SELECT file_name, crs_name, generate_subscripts(features, 1)::INT AS feature_no, unnest(features) AS feature
    FROM documents
)
SELECT {'file_name': file_name, 'feature_no': feature_no} AS shape_id, file_name, feature_no, crs_name,
       feature -> '$.properties' AS properties, feature -> '$.geometry' AS outline
FROM numbered
