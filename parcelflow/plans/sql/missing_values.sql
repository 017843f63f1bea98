-- The nulls of every field column in each residential dataset.
-- uses: monthly_null_counts
SELECT
    *,
    (null_pct > 90) IS TRUE AS high_null,
    row_number() OVER (PARTITION BY dataset ORDER BY null_pct DESC, column_name)::INT AS report_order
FROM (
    SELECT dataset, column_name, sum(m.null_count)::BIGINT AS null_count,
           round_even(sum(m.null_count)::DOUBLE / nullif(sum(row_count), 0)::DOUBLE * 100 * 100, 0) / 100
               AS null_pct
    FROM monthly_null_counts m
    GROUP BY ALL
)
