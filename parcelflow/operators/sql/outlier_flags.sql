-- The rows of the table screened with their invalid and outlier flags.
-- uses: outlier_bounds
SELECT
    screened.*,
    (close_price <= 0 OR living_area <= 0 OR days_on_market < 0) IS TRUE AS invalid_flag,
    (close_price NOT BETWEEN p.lower_bound AND p.upper_bound) IS TRUE AS close_price_outlier_flag,
    (living_area NOT BETWEEN a.lower_bound AND a.upper_bound) IS TRUE AS living_area_outlier_flag,
    (days_on_market NOT BETWEEN d.lower_bound AND d.upper_bound) IS TRUE AS days_on_market_outlier_flag,
    close_price_outlier_flag OR living_area_outlier_flag OR days_on_market_outlier_flag AS any_outlier_flag,
    NOT invalid_flag AND NOT any_outlier_flag AS is_clean
FROM screened
JOIN outlier_bounds p ON p.field_name = 'close_price'
JOIN outlier_bounds a ON a.field_name = 'living_area'
JOIN outlier_bounds d ON d.field_name = 'days_on_market'
