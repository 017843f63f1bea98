-- The fields of fetched records that jobs compute on, as text columns.
-- uses: page_records
SELECT
    *,
    field['ListingKey'] AS listing_key,
    field['MlsStatus'] AS mls_status,
    field['PropertyType'] AS property_type,
    field['ListingContractDate'] AS listing_contract_date,
    field['CloseDate'] AS close_date,
    field['ListPrice'] AS list_price,
    field['ClosePrice'] AS close_price
FROM page_records
