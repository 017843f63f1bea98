SELECT row_id, nullif(COLUMNS(* EXCLUDE (row_id)), '') AS "\0"
FROM (
    SELECT row_id, file_month, listing_key, unparsed_address, city, county_or_parish, postal_code,
           subdivision_name, list_office_name, list_agent_full_name, flooring, close_price, close_date
    FROM sold_records
    WHERE property_type = 'Residential'
)
