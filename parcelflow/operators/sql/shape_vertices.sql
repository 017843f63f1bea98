-- Every listed position of the table shapes, in degrees.
WITH whole AS (
    SELECT shape_id, crs_name, CASE outline ->> '$.type'
        WHEN 'Polygon' THEN [TRY_CAST(outline -> '$.coordinates' AS DOUBLE[][][])]
        WHEN 'MultiPolygon' THEN TRY_CAST(outline -> '$.coordinates' AS DOUBLE[][][][])
    END AS parts
    FROM shapes
), polygons AS (
    SELECT * EXCLUDE (parts), generate_subscripts(parts, 1)::INT AS polygon_no, unnest(parts) AS part FROM whole
), rings AS (
    SELECT * EXCLUDE (part), generate_subscripts(part, 1)::INT AS ring_no, unnest(part) AS ring FROM polygons
), vertices AS (
    SELECT * EXCLUDE (ring), generate_subscripts(ring, 1)::INT AS vertex_no, unnest(ring) AS xy FROM rings
)
SELECT
    shape_id, polygon_no, ring_no, vertex_no,
    CASE WHEN crs_name ~ '.*(3857|102100)' THEN degrees(xy[1] / 6378137) ELSE xy[1] END AS x,
    CASE WHEN crs_name ~ '.*(3857|102100)' THEN degrees(atan(sinh(xy[2] / 6378137))) ELSE xy[2] END AS y
FROM vertices
