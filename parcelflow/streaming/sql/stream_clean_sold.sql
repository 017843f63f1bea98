-- uses: enrich_sold_with_rates
SELECT
    enriched.*,
    CASE WHEN close_price <= 0 THEN 'close_price' WHEN living_area <= 0 THEN 'living_area'
         WHEN days_on_market < 0 THEN 'days_on_market' END AS invalid_reason,
    CASE WHEN invalid_reason IS NULL THEN 'accepted' ELSE 'quarantine' END AS destination
FROM enrich_sold_with_rates enriched JOIN sales USING (row_id)
