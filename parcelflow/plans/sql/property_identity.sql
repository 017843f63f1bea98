-- Every key is followed to all the keys that it can reach.
-- uses: placed_pulls
WITH RECURSIVE keyed AS (
    SELECT * FROM placed_pulls WHERE listing_key IS NOT NULL
), links AS (
    SELECT a.listing_key AS one, b.listing_key AS other FROM keyed a JOIN keyed b USING (postal_code, address)
    UNION
    SELECT a.listing_key, b.listing_key FROM keyed a JOIN keyed b USING (latitude, longitude) WHERE a.is_plausible
), reachable AS (
    SELECT listing_key, listing_key AS reached FROM keyed
    UNION
    SELECT listing_key, other FROM reachable JOIN links ON one = reached
)
SELECT listing_key, min(reached) AS home_key, count(*) AS home_listings FROM reachable GROUP BY ALL
