-- The table text_rows with its numbers and dates read. Unreadable cells are null.
WITH with_numbers AS (
    SELECT
        COLUMNS(lambda c: NOT regexp_matches(c, '_price$|^living_area$|^days_on_market$|rooms_total|itude$')),
        TRY_CAST(regexp_extract(
            COLUMNS('_price$|^living_area$|^days_on_market$|rooms_total|itude$'),
            '(?i)^ *([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)) *$', 1
        ) AS DOUBLE)
    FROM text_rows
)
SELECT
    COLUMNS(lambda c: NOT ends_with(c, '_date')),
    TRY_CAST(rtrim(regexp_extract(
        COLUMNS('_date$'),
        '^ *(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z?)?) *$', 1
    ), 'Z') AS TIMESTAMP)
FROM with_numbers
