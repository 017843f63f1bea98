-- uses: residential, quality_flags
SELECT row_id, listing_key, close_date, purchase_contract_date, listing_contract_date,
       contract_status_change_date, COLUMNS('_flag$')
FROM quality_flags
WHERE dataset = 'listings'
