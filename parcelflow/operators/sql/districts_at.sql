-- Each position with the districts that strictly contain it.
-- uses: district_shapes as shapes, containing_shapes
SELECT longitude, latitude, district_id, district_type, district_name AS school_district_name
FROM containing_shapes JOIN school_districts ON shape_id = district_id
