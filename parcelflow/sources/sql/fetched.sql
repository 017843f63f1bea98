-- Fetched records with numbers and dates read, and the month of the extract they belong in.
-- uses: stored_and_fetched_text as text_rows, typed_rows
SELECT * REPLACE (
    strftime(CASE WHEN feed = 'listing' THEN listing_contract_date
                  WHEN mls_status = 'Closed' THEN close_date END, '%Y%m') AS file_month
)
FROM typed_rows
WHERE feed IS NOT NULL
