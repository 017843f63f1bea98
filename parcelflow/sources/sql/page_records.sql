-- One row per record of a good page, with its filled fields as a map of text.
-- uses: opened_pages
WITH listed AS (
    SELECT * EXCLUDE (body), json_extract(body, '$.value[*]') AS records FROM opened_pages
), numbered AS (
    SELECT * EXCLUDE (records), generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record
    FROM listed
)
SELECT
    * EXCLUDE (record),
    map_from_entries([
        (member.key, CASE member.value::VARCHAR WHEN 'true' THEN 'True' WHEN 'false' THEN 'False'
                          ELSE nullif(member.value ->> '$', '') END)
        FOR member IN map_entries(TRY_CAST(record AS MAP(VARCHAR, JSON)))
    ]) AS field
FROM numbered
