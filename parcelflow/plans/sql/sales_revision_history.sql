-- uses: pulls
WITH months AS (
    SELECT strftime(unnest(generate_series(DATE '2024-01-01', DATE '2026-06-01', INTERVAL 1 MONTH)), '%Y-%m') AS as_of_month
), known AS (
    SELECT as_of_month, listing_key, property_type, close_price, strftime(close_date, '%Y-%m') AS close_yrmo
    FROM months JOIN pulls ON strftime(loaded_at, '%Y-%m') <= as_of_month
    WHERE dataset = 'sold' AND listing_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of_month, listing_key ORDER BY loaded_at DESC, row_id DESC) = 1
), counted AS (
    SELECT as_of_month, close_yrmo, listing_key, close_price, true AS is_sale
    FROM known
    WHERE property_type = 'Residential' AND close_yrmo BETWEEN '2024-01' AND as_of_month
), a_month_later AS (
    SELECT strftime((as_of_month || '-01')::DATE + INTERVAL 1 MONTH, '%Y-%m') AS as_of_month,
           close_yrmo, listing_key, true AS was_sale
    FROM counted
), cells AS (
    SELECT later.as_of_month, earlier.as_of_month AS close_yrmo
    FROM months later JOIN months earlier ON earlier.as_of_month <= later.as_of_month
)
SELECT as_of_month, close_yrmo, count(is_sale) AS sale_count, median(close_price) AS median_close_price,
       count(*) FILTER (is_sale AND was_sale IS NULL) AS keys_added,
       count(*) FILTER (was_sale AND is_sale IS NULL) AS keys_removed
FROM cells
LEFT JOIN (SELECT * FROM counted FULL JOIN a_month_later USING (as_of_month, close_yrmo, listing_key))
    USING (as_of_month, close_yrmo)
GROUP BY ALL
