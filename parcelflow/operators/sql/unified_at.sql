-- Each position with the unified districts that strictly contain it.
-- uses: districts_at
SELECT * EXCLUDE (district_type) FROM districts_at WHERE district_type = 'Unified'
