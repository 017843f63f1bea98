-- Every feed and month that a complete history has.
-- uses: history_months
SELECT unnest(['listing', 'sold']) AS feed, strftime(first_day, '%Y%m') AS file_month FROM history_months
