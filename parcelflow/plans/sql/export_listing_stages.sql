-- uses: file_columns, delivered, monthly_mortgage_rates
WITH listings AS (
    SELECT field, year_month, rate_30yr_fixed
    FROM (SELECT field, strftime(listing_contract_date, '%Y-%m') AS year_month FROM delivered WHERE feed = 'listing')
    LEFT JOIN monthly_mortgage_rates USING (year_month)
), stages(stage_no, table_name) AS (
    VALUES (1, 'listings'), (2, 'listings_with_rates'), (3, 'listings_cleaned')
), headers AS (
    SELECT DISTINCT column_name, 1 AS added_at FROM file_columns WHERE feed = 'listing'
    UNION ALL SELECT unnest(['year_month', 'rate_30yr_fixed']), 2
    UNION ALL SELECT unnest([
        'invalid_close_price', 'invalid_living_area', 'invalid_dom', 'invalid_bedrooms', 'invalid_bathrooms',
        'listing_after_close', 'purchase_after_close', 'negative_timeline', 'missing_coords', 'zero_coords',
        'positive_longitude'
    ]) || '_flag', 3
), cells AS (
    SELECT table_name, column_name, added_at, field, CASE
        WHEN added_at = 3 THEN 'a flag'
        WHEN added_at = 2 THEN if(column_name = 'year_month', year_month, rate_30yr_fixed::VARCHAR)
        WHEN stage_no >= 2 AND column_name = 'ListingContractDate'
            OR stage_no = 3 AND column_name IN ('CloseDate', 'PurchaseContractDate', 'ContractStatusChangeDate')
        THEN TRY_CAST(rtrim(regexp_extract(
            field[column_name], '^ *(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z?)?) *$', 1
        ), 'Z') AS TIMESTAMP)::VARCHAR
        ELSE field[column_name]
    END AS cell
    FROM headers
    JOIN stages ON added_at <= stage_no AND NOT (stage_no = 3 AND ends_with(column_name, '.1'))
    LEFT JOIN listings ON true
)
SELECT table_name, column_name, count(field) AS row_count, count(cell) AS filled_cells,
       CASE WHEN added_at = 1 AND NOT contains(column_name, 'Date') THEN coalesce(sum(length(cell)), 0) END::BIGINT AS code_points
FROM cells
GROUP BY table_name, column_name, added_at
