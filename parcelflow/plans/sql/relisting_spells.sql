-- uses: latest_pulls
WITH attempts AS (
    SELECT *, (
        lag(mls_status) OVER home IN ('Expired', 'Canceled', 'Withdrawn')
        AND listing_contract_date::DATE - lag(contract_status_change_date::DATE) OVER home BETWEEN 0 AND 90
    ) IS NOT TRUE AS starts_spell
    FROM latest_pulls
    WHERE dataset = 'listings' AND listing_contract_date IS NOT NULL AND postal_code <> '' AND address <> ''
    WINDOW home AS (PARTITION BY postal_code, address ORDER BY listing_contract_date::DATE, listing_key)
), numbered AS (
    SELECT *, sum(starts_spell::INT) OVER home AS spell_no
    FROM attempts
    WINDOW home AS (PARTITION BY postal_code, address ORDER BY listing_contract_date::DATE, listing_key)
)
SELECT
    listing_key, first_value(listing_key) OVER spell AS first_listing_key,
    (row_number() OVER spell)::INT AS attempt_no, sum(greatest(days_on_market, 0)) OVER spell AS cumulative_days
FROM numbered
WINDOW spell AS (PARTITION BY postal_code, address, spell_no ORDER BY listing_contract_date::DATE, listing_key)
