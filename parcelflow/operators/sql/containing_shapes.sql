-- Each position in typed_rows with each shape that strictly contains it, by counting ray crossings.
-- uses: shape_edges
WITH level_edges AS (
    SELECT *, (x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1) AS side
    FROM (SELECT DISTINCT longitude, latitude FROM typed_rows WHERE isfinite(longitude))
    JOIN shape_edges ON latitude BETWEEN least(y1, y2) AND greatest(y1, y2)
), rings AS (
    SELECT longitude, latitude, shape_id, polygon_no, ring_no,
           count(*) FILTER ((y1 > latitude) <> (y2 > latitude) AND (side > 0) = (y2 > y1)) % 2 = 1 AS inside,
           bool_or(side = 0 AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2)) AS touched
    FROM level_edges
    GROUP BY ALL
), polygons AS (
    SELECT longitude, latitude, shape_id, polygon_no, bool_or(touched) AS touched,
           bool_or(inside AND ring_no = 1) AND NOT bool_or(inside AND ring_no > 1) AS inside
    FROM rings
    GROUP BY ALL
)
SELECT longitude, latitude, shape_id
FROM polygons
GROUP BY ALL
HAVING bool_or(inside) AND NOT bool_or(touched)
