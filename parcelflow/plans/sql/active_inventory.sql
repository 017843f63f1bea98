-- uses: latest_pulls, history_months
WITH exits AS (
    SELECT listing_key, min(least(
        purchase_contract_date, close_date,
        CASE WHEN mls_status IN ('Expired', 'Canceled', 'Withdrawn') THEN contract_status_change_date END
    ))::DATE AS left_on
    FROM residential
    GROUP BY ALL
)
SELECT county_or_parish, strftime(first_day, '%Y-%m') AS year_month, count(*) AS active_listings,
       avg(last_day(first_day) - listing_contract_date::DATE) AS mean_age_days
FROM latest_pulls
JOIN exits USING (listing_key)
JOIN history_months ON listing_contract_date::DATE <= last_day(first_day)
WHERE dataset = 'listings' AND county_or_parish IS NOT NULL AND (left_on <= last_day(first_day)) IS NOT TRUE
GROUP BY ALL
