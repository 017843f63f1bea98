-- uses: latest_pulls
WITH agents AS (
    SELECT county_or_parish, list_agent_full_name, list_office_name, count(*) AS sale_count,
           round(sum(close_price), 2) AS volume
    FROM latest_pulls
    WHERE dataset = 'sold' AND close_price > 0
        AND county_or_parish IS NOT NULL AND list_agent_full_name IS NOT NULL AND list_office_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    county_or_parish,
    row_number() OVER (
        PARTITION BY county_or_parish ORDER BY volume DESC, list_agent_full_name, list_office_name
    )::INT AS agent_rank,
    * EXCLUDE (county_or_parish)
FROM agents
QUALIFY agent_rank <= 10
