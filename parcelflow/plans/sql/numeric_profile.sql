-- uses: residential
SELECT
    dataset, field_name, count(*) AS value_count, min(x) AS min_value, max(x) AS max_value,
    avg(x) AS mean_value, quantile_cont(x, 0.25) AS p25, median(x) AS median_value,
    quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.99) AS p99
FROM residential UNPIVOT (x FOR field_name IN (close_price, living_area, days_on_market))
GROUP BY ALL
