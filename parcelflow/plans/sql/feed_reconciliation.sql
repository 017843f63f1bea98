-- uses: latest_pulls
SELECT
    listing_key,
    CASE WHEN l.row_id IS NULL THEN 'sold_only'
         WHEN s.row_id IS NULL THEN 'listing_only'
         WHEN l.mls_status IS DISTINCT FROM 'Closed' THEN 'listing_not_closed'
         WHEN l.close_price IS DISTINCT FROM s.close_price
             OR l.close_date::DATE IS DISTINCT FROM s.close_date::DATE THEN 'differs'
         ELSE 'agrees' END AS finding,
    l.mls_status AS listing_status, l.close_price AS listing_close_price, s.close_price AS sold_close_price
FROM (SELECT * FROM latest_pulls WHERE dataset = 'listings') l
FULL JOIN (SELECT * FROM latest_pulls WHERE dataset = 'sold') s USING (listing_key)
WHERE s.row_id IS NOT NULL OR l.mls_status = 'Closed'
