-- uses: sales as screened, outlier_flags, monthly_mortgage_rates
WITH months AS (
    SELECT date_trunc('month', close_date) AS first_day, count(*) AS sale_count, sum(close_price) AS volume,
           median(close_price) AS median_close_price, median(price_per_sqft) AS median_price_per_sqft,
           median(days_on_market) AS median_days_on_market
    FROM outlier_flags
    WHERE is_clean AND close_date IS NOT NULL
    GROUP BY ALL
)
SELECT strftime(this.first_day, '%Y-%m') AS close_yrmo, this.* EXCLUDE (first_day),
       this.median_close_price / earlier.median_close_price AS price_vs_year_ago, rate_30yr_fixed
FROM months this
LEFT JOIN months earlier ON earlier.first_day = this.first_day - INTERVAL 1 YEAR
LEFT JOIN monthly_mortgage_rates ON year_month = strftime(this.first_day, '%Y-%m')
