-- uses: sales as screened, outlier_bounds
SELECT
    field_name, q1, q3, lower_bound, upper_bound,
    count(*) FILTER (field_value NOT BETWEEN lower_bound AND upper_bound) AS flagged_rows,
    100 * flagged_rows / (SELECT nullif(count(*), 0) FROM screened) AS flagged_pct
FROM outlier_bounds LEFT JOIN screened_values USING (field_name)
GROUP BY field_name, q1, q3, lower_bound, upper_bound
