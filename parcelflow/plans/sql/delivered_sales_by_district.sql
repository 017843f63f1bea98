-- The residential sales of the chosen files, once per unified district that contains them.
-- uses: delivered, unified_at
SELECT *, strftime(close_date, '%Y-%m') AS close_yrmo
FROM delivered LEFT JOIN unified_at USING (longitude, latitude)
WHERE feed = 'sold'
