-- Both record tables, as text.
SELECT 'sold' AS dataset, * FROM sold_records
UNION ALL BY NAME
SELECT 'listings' AS dataset, * FROM listing_records
