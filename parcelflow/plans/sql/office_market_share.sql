-- uses: sales
WITH sides AS (
    SELECT county_or_parish, side, office_name, in_house
    FROM (SELECT *, list_office_name = buyer_office_name AS in_house FROM sales)
    UNPIVOT (office_name FOR side IN (list_office_name, buyer_office_name))
    WHERE county_or_parish IS NOT NULL
), offices AS (
    SELECT
        county_or_parish, office_name,
        count(*) FILTER (side = 'list_office_name') AS list_sides,
        count(*) FILTER (side = 'buyer_office_name') AS buyer_sides,
        count(*) FILTER (in_house) // 2 AS both_sides,
        count(*) / sum(count(*)) OVER (PARTITION BY county_or_parish) AS side_share
    FROM sides
    GROUP BY county_or_parish, office_name
)
SELECT *, sum(side_share ^ 2) OVER (PARTITION BY county_or_parish) AS county_concentration FROM offices
