sales_padded AS (
    SELECT * REPLACE (CASE WHEN length(zipcode) < 5 THEN lpad(zipcode, 5, '0') ELSE zipcode END AS zipcode)
    FROM sales_wide
),
sales_kept AS (
    SELECT * FROM sales_padded
    WHERE zipcode IN (SELECT zipcode FROM sales_padded GROUP BY zipcode HAVING count(*) = 1)
),
sales_months AS (
    SELECT zipcode, COLUMNS('^m[0-9]{4}_[0-9]{2}$') FROM sales_kept
),
sales_long AS (
    SELECT * FROM sales_months
    UNPIVOT INCLUDE NULLS (cell FOR month_col IN (COLUMNS('^m[0-9]{4}_[0-9]{2}$')))
),
sales_cells AS (
    SELECT zipcode,
           CAST((CAST(substr(month_col, 2, 4) AS INTEGER) - 2018) * 12
                + CAST(substr(month_col, 7, 2) AS INTEGER) - 3 AS INTEGER) AS period,
           cell
    FROM sales_long
)
