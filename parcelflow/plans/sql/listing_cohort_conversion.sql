-- uses: sales
WITH listed AS (
    SELECT listing_key, min(listing_contract_date)::DATE AS listed_on
    FROM residential
    WHERE dataset = 'listings' AND listing_key IS NOT NULL AND listing_contract_date IS NOT NULL
    GROUP BY ALL
), waits AS (
    SELECT listed.listing_key, listed_on, min(close_date::DATE - listed_on) AS waited
    FROM listed LEFT JOIN sales ON sales.listing_key = listed.listing_key AND close_date::DATE >= listed_on
    GROUP BY ALL
)
SELECT
    strftime(listed_on, '%Y-%m') AS cohort_month, count(*) AS listings, count(waited) AS closed,
    count(*) FILTER (waited <= 30) AS closed_30, count(*) FILTER (waited <= 90) AS closed_90,
    count(*) FILTER (waited <= 180) AS closed_180, median(waited::DOUBLE) AS median_days_to_close
FROM waits
GROUP BY ALL
