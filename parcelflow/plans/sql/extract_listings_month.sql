-- uses: fetched
SELECT
    page_id, record_no, listing_key, field['CloseDate'] AS close_date, field['ClosePrice'] AS close_price,
    field['Latitude'] AS latitude, field['Longitude'] AS longitude,
    field['UnparsedAddress'] AS unparsed_address, property_type, field['LivingArea'] AS living_area,
    field['ListPrice'] AS list_price, mls_status, field['SubdivisionName'] AS subdivision_name,
    field['City'] AS city, field['ListingContractDate'] AS listing_contract_date,
    field['NewConstructionYN'] AS new_construction_yn, field['PostalCode'] AS postal_code
FROM fetched
WHERE feed = 'listing' AND file_month = '202605'
