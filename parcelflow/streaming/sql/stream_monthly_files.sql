-- uses: delivered
SELECT line_id, feed, file_month, listing_key, unparsed_address, postal_code, listing_contract_date,
       purchase_contract_date, close_date, close_price
FROM delivered
