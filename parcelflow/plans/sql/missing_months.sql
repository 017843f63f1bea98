-- uses: feed_months, monthly_file_manifest
SELECT feed, file_month FROM feed_months
EXCEPT
SELECT feed, file_month FROM monthly_file_manifest
