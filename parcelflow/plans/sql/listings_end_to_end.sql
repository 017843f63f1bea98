-- uses: delivered, quality_flags, monthly_mortgage_rates
SELECT line_id, listing_key, year_month, rate_30yr_fixed, COLUMNS('_flag$')
FROM (SELECT *, strftime(listing_contract_date, '%Y-%m') AS year_month FROM quality_flags)
LEFT JOIN monthly_mortgage_rates USING (year_month)
WHERE feed = 'listing'
