-- uses: stored_records
WITH spellings AS (
    SELECT office_name, count(*) AS mentions,
           trim(regexp_replace(lower(nfc_normalize(office_name)), '[\s\v\x{85}\p{Z}]+', ' ', 'g')) AS office
    FROM (SELECT unnest([list_office_name, buyer_office_name]) AS office_name FROM stored_records)
    GROUP BY office_name
)
SELECT
    office_name, mentions,
    first_value(office_name) OVER (PARTITION BY office ORDER BY mentions DESC, office_name) AS standard_name,
    sum(mentions) OVER (PARTITION BY office)::BIGINT AS group_mentions
FROM spellings
WHERE office <> ''
QUALIFY count(*) OVER (PARTITION BY office) > 1
