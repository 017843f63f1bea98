-- The non-null values of the three screened numbers in the table screened.
SELECT field_name, field_value
FROM screened UNPIVOT (field_value FOR field_name IN (close_price, living_area, days_on_market))
