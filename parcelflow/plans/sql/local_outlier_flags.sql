-- uses: sales as screened, outlier_flags
WITH peers AS (
    SELECT county_or_parish, property_sub_type,
           quantile_cont(close_price, 0.25) AS q1, quantile_cont(close_price, 0.75) AS q3
    FROM screened
    GROUP BY ALL
)
SELECT
    row_id, close_price,
    nullif(q1 - 1.5 * (q3 - q1), 'nan'::DOUBLE) AS lower_bound,
    nullif(q3 + 1.5 * (q3 - q1), 'nan'::DOUBLE) AS upper_bound,
    (close_price < lower_bound OR close_price > upper_bound) IS TRUE AS local_outlier,
    close_price_outlier_flag AS global_outlier
FROM outlier_flags LEFT JOIN peers USING (county_or_parish, property_sub_type)
