-- uses: sales as screened, outlier_flags
WITH survivors AS (
    SELECT [(SELECT count(*) FROM sold_records), count(*), count(*) FILTER (NOT invalid_flag),
            count(*) FILTER (is_clean)] AS counts
    FROM outlier_flags
), stages AS (
    SELECT unnest([1, 2, 3]) AS stage_no, unnest(['residential', 'valid', 'within_bounds']) AS stage,
           unnest(counts[1:3]) AS rows_in, unnest(counts[2:4]) AS rows_out
    FROM survivors
)
SELECT *, rows_in - rows_out AS rows_removed, 100 * rows_removed / nullif(rows_in, 0) AS removed_pct
FROM stages
