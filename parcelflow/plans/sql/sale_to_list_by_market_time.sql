-- uses: sales
SELECT
    year(close_date) AS close_year,
    CASE WHEN days_on_market <= 7 THEN '0-7' WHEN days_on_market <= 30 THEN '8-30'
         WHEN days_on_market <= 60 THEN '31-60' WHEN days_on_market <= 90 THEN '61-90'
         ELSE '91+' END AS dom_band,
    count(*) AS sale_count,
    count(*) FILTER (close_price > original_list_price) AS above_list,
    count(*) FILTER (close_price = original_list_price) AS at_list,
    count(*) FILTER (close_price < original_list_price) AS below_list,
    median(price_ratio) AS median_price_ratio
FROM sales
WHERE close_date IS NOT NULL AND close_price > 0 AND original_list_price > 0 AND days_on_market >= 0
GROUP BY ALL
