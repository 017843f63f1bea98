-- uses: delivered_sales_by_district
WITH versions AS (
    SELECT line_id, district_id, file_month, listing_key, close_price, living_area, days_on_market, through,
           quantile_cont(close_price, [0.25, 0.75]) OVER (PARTITION BY through) AS p,
           quantile_cont(living_area, [0.25, 0.75]) OVER (PARTITION BY through) AS a,
           quantile_cont(days_on_market, [0.25, 0.75]) OVER (PARTITION BY through) AS d
    FROM delivered_sales_by_district JOIN (VALUES ('202604'), ('202605')) ends(through) ON file_month <= through
)
SELECT line_id, district_id,
       CASE WHEN file_month = '202605' THEN 'added' WHEN min(through) = '202605' THEN 'readmitted' ELSE 'removed' END AS change,
       file_month, listing_key, close_price, living_area, days_on_market
FROM versions
WHERE (
    close_price <= 0 OR living_area <= 0 OR days_on_market < 0
    OR close_price NOT BETWEEN p[1] - 1.5 * (p[2] - p[1]) AND p[2] + 1.5 * (p[2] - p[1])
    OR living_area NOT BETWEEN a[1] - 1.5 * (a[2] - a[1]) AND a[2] + 1.5 * (a[2] - a[1])
    OR days_on_market NOT BETWEEN d[1] - 1.5 * (d[2] - d[1]) AND d[2] + 1.5 * (d[2] - d[1])
) IS NOT TRUE
GROUP BY line_id, district_id, file_month, listing_key, close_price, living_area, days_on_market
HAVING count(*) = 1
