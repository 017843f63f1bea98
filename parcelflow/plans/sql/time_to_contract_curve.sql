-- uses: residential
WITH listings AS (
    SELECT county_or_parish, purchase_contract_date IS NOT NULL AS agreed,
           coalesce(purchase_contract_date, CASE
               WHEN mls_status IN ('Expired', 'Canceled', 'Withdrawn') THEN contract_status_change_date
               WHEN mls_status = 'Active' THEN loaded_at
           END)::DATE - listing_contract_date::DATE AS duration_days
    FROM residential
    WHERE listing_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing_key ORDER BY dataset = 'sold' DESC, loaded_at DESC, row_id DESC) = 1
), endings AS (
    SELECT county_or_parish, duration_days,
           sum(count(*)) OVER (PARTITION BY county_or_parish ORDER BY duration_days DESC)::BIGINT AS at_risk,
           count(*) FILTER (agreed) AS contracts, count(*) FILTER (NOT agreed) AS censored
    FROM listings
    WHERE duration_days >= 0 AND county_or_parish IS NOT NULL
    GROUP BY county_or_parish, duration_days
)
SELECT *, product(1 - contracts / at_risk) OVER (PARTITION BY county_or_parish ORDER BY duration_days) AS still_waiting
FROM endings
