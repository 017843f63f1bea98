-- uses: residential, districts_at
SELECT
    row_id, listing_key,
    min(district_id) FILTER (district_type = 'Unified') AS unified_id,
    min(district_id) FILTER (district_type = 'Elementary') AS elementary_id,
    min(district_id) FILTER (district_type = 'High') AS high_id,
    count(district_id)::INT AS district_count
FROM residential LEFT JOIN districts_at USING (longitude, latitude)
WHERE dataset = 'listings'
GROUP BY ALL
