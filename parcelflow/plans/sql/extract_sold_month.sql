-- uses: fetched
SELECT
    page_id, record_no, field['ViewYN'] AS view_yn, field['OriginalListPrice'] AS original_list_price,
    listing_key, field['CloseDate'] AS close_date, field['ClosePrice'] AS close_price,
    field['Latitude'] AS latitude, field['Longitude'] AS longitude,
    field['UnparsedAddress'] AS unparsed_address, property_type, field['LivingArea'] AS living_area,
    mls_status, field['SubdivisionName'] AS subdivision_name, field['City'] AS city,
    field['PostalCode'] AS postal_code, field['OriginatingSystemName'] AS originating_system_name
FROM fetched
WHERE feed = 'sold' AND file_month = '202605'
