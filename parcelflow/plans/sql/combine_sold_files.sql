-- uses: file_records
SELECT
    line_id, file_month, field['BuyerAgentAOR'] AS buyer_agent_aor, field['Flooring'] AS flooring,
    listing_key, close_date, close_price, unparsed_address, property_type, living_area, days_on_market,
    field['ListOfficeName'] AS list_office_name, field['CountyOrParish'] AS county_or_parish,
    purchase_contract_date, postal_code, field['OriginatingSystemName'] AS originating_system_name,
    field['OriginatingSystemSubName'] AS originating_system_sub_name
FROM file_records
WHERE feed = 'sold' AND property_type = 'Residential'
