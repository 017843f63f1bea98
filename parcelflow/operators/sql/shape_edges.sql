-- Every edge of the table shapes.
-- uses: shape_vertices
SELECT shape_id, polygon_no, ring_no, x AS x1, y AS y1, lead(x) OVER ring AS x2, lead(y) OVER ring AS y2
FROM shape_vertices
WINDOW ring AS (PARTITION BY shape_id, polygon_no, ring_no ORDER BY vertex_no)
QUALIFY x2 IS NOT NULL
