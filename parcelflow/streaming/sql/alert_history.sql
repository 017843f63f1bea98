-- The sales from which the bounds for alerts are taken.
-- uses: sales
SELECT * FROM sales WHERE file_month < '202601'
