-- uses: missing_values
SELECT dataset, column_name, null_count, null_pct FROM missing_values WHERE high_null
