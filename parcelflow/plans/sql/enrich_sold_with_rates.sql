-- uses: sales, monthly_mortgage_rates
SELECT dated.*, rate_30yr_fixed
FROM (SELECT row_id, listing_key, close_date, strftime(close_date, '%Y-%m') AS year_month FROM sales) dated
LEFT JOIN monthly_mortgage_rates USING (year_month)
