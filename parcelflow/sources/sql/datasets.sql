-- The names of the two datasets.
SELECT unnest(['listings', 'sold']) AS dataset
