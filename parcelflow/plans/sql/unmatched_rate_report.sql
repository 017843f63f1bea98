-- uses: datasets, residential, monthly_mortgage_rates
WITH dated AS (
    SELECT dataset, row_id,
           strftime(CASE dataset WHEN 'sold' THEN close_date ELSE listing_contract_date END, '%Y-%m') AS year_month
    FROM residential
)
SELECT
    dataset,
    count(row_id) AS row_count,
    count(row_id) FILTER (year_month IS NULL) AS no_date_rows,
    count(year_month) FILTER (rate_30yr_fixed IS NULL) AS no_rate_rows,
    no_date_rows + no_rate_rows AS unmatched_rows
FROM datasets LEFT JOIN dated USING (dataset) LEFT JOIN monthly_mortgage_rates USING (year_month)
GROUP BY dataset
