-- uses: residential
SELECT
    county_or_parish,
    strftime(CASE dataset WHEN 'sold' THEN close_date ELSE listing_contract_date END, '%Y-%m') AS year_month,
    count(DISTINCT listing_key) FILTER (dataset = 'listings') AS new_listings,
    count(DISTINCT listing_key) FILTER (dataset = 'sold') AS closed_sales,
    closed_sales / nullif(new_listings, 0) AS sales_per_listing
FROM residential
WHERE listing_key IS NOT NULL AND county_or_parish IS NOT NULL AND year_month IS NOT NULL
GROUP BY county_or_parish, year_month
