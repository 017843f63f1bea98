-- uses: residential, monthly_mortgage_rates
SELECT dated.*, rate_30yr_fixed
FROM (
    SELECT row_id, listing_key, listing_contract_date, strftime(listing_contract_date, '%Y-%m') AS year_month
    FROM residential
    WHERE dataset = 'listings'
) dated
LEFT JOIN monthly_mortgage_rates USING (year_month)
