-- The residential sales, repeats included.
-- uses: residential
SELECT * FROM residential WHERE dataset = 'sold'
