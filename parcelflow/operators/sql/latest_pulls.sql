-- The latest residential row of each listing key in each dataset.
-- uses: residential
SELECT * FROM residential
WHERE listing_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset, listing_key ORDER BY loaded_at DESC, row_id DESC) = 1
