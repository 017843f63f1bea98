-- uses: sales, monthly_mortgage_rates
WITH months AS (
    SELECT county_or_parish, strftime(close_date, '%Y-%m') AS year_month, count(*) AS sale_count,
           median(close_price) AS median_close_price
    FROM sales
    WHERE close_price > 0 AND close_date IS NOT NULL AND county_or_parish IS NOT NULL
    GROUP BY ALL
)
SELECT months.*, rate_30yr_fixed,
       median_close_price * CASE WHEN r = 0 THEN 1 / 360 ELSE r / (1 - pow(1 + r, -360)) END AS monthly_payment
FROM months LEFT JOIN (SELECT *, rate_30yr_fixed / 1200 AS r FROM monthly_mortgage_rates) USING (year_month)
