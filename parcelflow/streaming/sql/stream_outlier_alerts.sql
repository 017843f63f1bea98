-- uses: alert_history as screened, outlier_bounds
SELECT row_id, field_name, field_value, lower_bound, upper_bound
FROM (SELECT * FROM sales UNPIVOT (field_value FOR field_name IN (close_price, living_area, days_on_market)))
JOIN outlier_bounds USING (field_name)
WHERE file_month >= '202601' AND field_value NOT BETWEEN lower_bound AND upper_bound
