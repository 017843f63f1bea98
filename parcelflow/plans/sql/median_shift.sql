-- uses: sales as screened, outlier_flags
SELECT
    field_name, median(x) AS median_before, median(x) FILTER (is_clean) AS median_after,
    100 * (median_after - median_before) / nullif(median_before, 0) AS pct_change
FROM measure_names
LEFT JOIN (SELECT * FROM outlier_flags UNPIVOT (x FOR field_name IN (close_price, living_area, days_on_market)))
    USING (field_name)
GROUP BY field_name
