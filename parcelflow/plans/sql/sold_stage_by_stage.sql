-- uses: delivered_sales_by_district as screened, outlier_flags, quality_flags, monthly_mortgage_rates
WITH marked AS (
    SELECT file_month, rate_30yr_fixed, negative_timeline_flag, school_district_name, any_outlier_flag, is_clean,
           row_number() OVER (PARTITION BY line_id) AS copy_no
    FROM outlier_flags
    JOIN (SELECT line_id, negative_timeline_flag FROM quality_flags) USING (line_id)
    LEFT JOIN monthly_mortgage_rates ON year_month = close_yrmo
), stages(stage_no, stage) AS (
    VALUES (1, 'combined'), (2, 'with_rates'), (3, 'cleaned'), (4, 'with_metrics'), (5, 'flagged'), (6, 'clean')
)
SELECT
    stage, file_month, count(*) AS row_count,
    CASE WHEN stage_no >= 2 THEN count(rate_30yr_fixed) END AS rated_rows,
    CASE WHEN stage_no >= 3 THEN count(*) FILTER (negative_timeline_flag) END AS bad_timeline_rows,
    CASE WHEN stage_no >= 4 THEN count(school_district_name) END AS district_rows,
    CASE WHEN stage_no >= 5 THEN count(*) FILTER (any_outlier_flag) END AS outlier_rows
FROM marked JOIN stages ON (stage_no >= 4 OR copy_no = 1) AND (stage_no < 6 OR is_clean)
GROUP BY stage, stage_no, file_month
