-- uses: boundary_features as shapes, shape_vertices
SELECT shape_id.*, polygon_no, ring_no, vertex_no, x AS longitude, y AS latitude FROM shape_vertices
