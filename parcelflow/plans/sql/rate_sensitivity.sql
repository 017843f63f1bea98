-- uses: county_affordability
SELECT
    county_or_parish, count(*) AS month_count,
    CASE WHEN count(*) >= 3 THEN nullif(corr(rate_30yr_fixed, sale_count), 'nan'::DOUBLE) END AS sales_correlation,
    CASE WHEN count(*) >= 3 THEN nullif(corr(rate_30yr_fixed, median_close_price), 'nan'::DOUBLE) END
        AS price_correlation
FROM county_affordability
WHERE year_month BETWEEN '2024-01' AND '2026-05' AND rate_30yr_fixed IS NOT NULL
GROUP BY ALL
