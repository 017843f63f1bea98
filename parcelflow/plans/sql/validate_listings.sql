-- uses: missing_values
SELECT * EXCLUDE (dataset) FROM missing_values WHERE dataset = 'listings'
