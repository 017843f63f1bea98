-- Each pass carries the rows that enter it as one list.
-- uses: sales
WITH RECURSIVE passes AS (
    SELECT 0 AS round_no, NULL::BIGINT AS rows_in, NULL::DOUBLE[] AS uppers,
           coalesce(list([close_price, living_area, days_on_market]), []) AS kept
    FROM sales
    UNION ALL
    SELECT round_no + 1, len(kept), highs, [
        x FOR x IN kept
        IF (x[1] <= 0 OR x[2] <= 0 OR x[3] < 0 OR x[1] NOT BETWEEN lows[1] AND highs[1]
            OR x[2] NOT BETWEEN lows[2] AND highs[2] OR x[3] NOT BETWEEN lows[3] AND highs[3]) IS NOT TRUE
    ]
    FROM (
        SELECT *, [q[1] - 1.5 * (q[2] - q[1]) FOR q IN quartiles] AS lows,
                  [q[2] + 1.5 * (q[2] - q[1]) FOR q IN quartiles] AS highs
        FROM (
            SELECT *, [list_aggregate([x[i] FOR x IN kept], 'quantile_cont', [0.25, 0.75])
                       FOR i IN [1, 2, 3]] AS quartiles
            FROM passes
            WHERE len(kept) IS DISTINCT FROM rows_in
        )
    )
)
SELECT round_no, rows_in, rows_in - len(kept) AS rows_removed, uppers[1] AS close_price_upper,
       uppers[2] AS living_area_upper, uppers[3] AS days_on_market_upper
FROM passes
WHERE round_no > 0
