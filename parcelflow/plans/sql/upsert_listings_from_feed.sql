-- A stored row wins a tie with a fetched one, because only stored rows have a row_id.
-- uses: stored_and_fetched_text as text_rows, typed_rows
SELECT
    listing_key,
    CASE WHEN row_id IS NOT NULL THEN 'kept'
         WHEN count(row_id) OVER (PARTITION BY listing_key) > 0 THEN 'updated'
         ELSE 'inserted' END AS outcome,
    coalesce(loaded_at, fetched_at) AS as_of,
    mls_status, property_type, list_price, close_price, listing_contract_date
FROM typed_rows
WHERE (dataset = 'listings' OR feed = 'listing') AND listing_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY listing_key ORDER BY as_of DESC, row_id DESC NULLS LAST, page_id DESC, record_no DESC
) = 1
