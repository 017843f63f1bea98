-- uses: fetched
SELECT page_id, record_no, feed, listing_key, mls_status, property_type, listing_contract_date,
       close_date, list_price, close_price
FROM fetched
