-- uses: sales
SELECT DISTINCT
    listing_key, l.listing_contract_date::DATE AS listed_on, s.close_date::DATE AS closed_on,
    closed_on - listed_on AS days_to_close
FROM residential l JOIN sales s USING (listing_key)
WHERE l.dataset = 'listings' AND days_to_close BETWEEN 0 AND 365
