WITH s AS (
    SELECT CASE WHEN length(zipcode) < 5 THEN lpad(zipcode, 5, '0') ELSE zipcode END AS zipcode FROM sales_wide
), p AS (
    SELECT CASE WHEN length(zipcode) < 5 THEN lpad(zipcode, 5, '0') ELSE zipcode END AS zipcode FROM price_wide
)
SELECT 'sales' AS source, zipcode, count(*) AS row_count FROM s GROUP BY zipcode HAVING count(*) >= 2
UNION ALL
SELECT 'prices', zipcode, count(*) FROM p GROUP BY zipcode HAVING count(*) >= 2
