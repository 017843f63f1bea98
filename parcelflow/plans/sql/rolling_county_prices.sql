-- uses: sales, history_months
SELECT
    county_or_parish, strftime(first_day, '%Y-%m') AS year_month,
    count(*) FILTER (close_date >= first_day) AS month_sales, count(*) AS window_sales,
    median(close_price) AS window_median_price
FROM sales JOIN history_months ON date_diff('month', close_date, first_day) BETWEEN 0 AND 2
WHERE close_price > 0 AND county_or_parish IS NOT NULL
GROUP BY ALL
