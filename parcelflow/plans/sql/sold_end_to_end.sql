-- uses: delivered_sales_by_district as screened, outlier_flags, quality_flags, monthly_mortgage_rates
SELECT line_id, district_id, listing_key, close_price, living_area, days_on_market, close_yrmo,
       rate_30yr_fixed, price_ratio, price_per_sqft, negative_timeline_flag, school_district_name
FROM outlier_flags
JOIN (SELECT line_id, negative_timeline_flag FROM quality_flags) USING (line_id)
LEFT JOIN monthly_mortgage_rates ON year_month = close_yrmo
WHERE is_clean
