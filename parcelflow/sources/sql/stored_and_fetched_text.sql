-- Stored rows, which have a dataset, and fetched records, which have a feed.
-- uses: stored_records, fetched_text
SELECT * FROM stored_records UNION ALL BY NAME SELECT * FROM fetched_text
