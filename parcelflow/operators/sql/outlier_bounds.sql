-- The quartiles and outlier bounds of the table screened.
-- uses: measure_names, screened_values
SELECT *, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM (
    SELECT field_name, quantile_cont(field_value, 0.25) AS q1, quantile_cont(field_value, 0.75) AS q3
    FROM measure_names LEFT JOIN screened_values USING (field_name)
    GROUP BY ALL
)
