-- uses: monthly_null_counts
SELECT
    this.*,
    100 * this.null_count / this.row_count AS null_pct,
    100 * earlier.null_count / earlier.row_count AS previous_null_pct
FROM monthly_null_counts this
LEFT JOIN monthly_null_counts earlier
    ON earlier.dataset = this.dataset
    AND earlier.column_name = this.column_name
    AND earlier.file_month = strftime(try_strptime(this.file_month, '%Y%m') - INTERVAL 1 MONTH, '%Y%m')
WHERE this.row_count > 0 AND NOT ends_with(this.column_name, '_1')
