-- The readable shapes of the current district layer.
SELECT district_id AS shape_id, 'EPSG:4326' AS crs_name,
       CASE WHEN json_valid(geometry_json) THEN geometry_json END AS outline
FROM school_districts
