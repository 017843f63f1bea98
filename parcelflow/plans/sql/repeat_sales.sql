-- uses: sales
WITH closings AS (
    SELECT row_id, postal_code, address, close_date::DATE AS closed_on, close_price
    FROM sales
    WHERE close_price > 0 AND close_date IS NOT NULL AND postal_code <> '' AND address <> ''
    QUALIFY row_id = max(row_id) OVER (PARTITION BY postal_code, address, closed_on)
)
SELECT
    row_id, lag(row_id) OVER home AS previous_row_id, closed_on - lag(closed_on) OVER home AS held_days,
    close_price, lag(close_price) OVER home AS previous_price, close_price / previous_price AS price_multiple
FROM closings
WINDOW home AS (PARTITION BY postal_code, address ORDER BY closed_on)
QUALIFY previous_row_id IS NOT NULL
