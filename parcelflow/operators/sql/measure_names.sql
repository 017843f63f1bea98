-- The three numbers that are screened for outliers.
SELECT unnest(['close_price', 'living_area', 'days_on_market']) AS field_name
