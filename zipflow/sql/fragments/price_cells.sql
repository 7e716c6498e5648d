price_padded AS (
    SELECT * REPLACE (CASE WHEN length(zipcode) < 5 THEN lpad(zipcode, 5, '0') ELSE zipcode END AS zipcode)
    FROM price_wide
),
price_kept AS (
    SELECT * FROM price_padded
    WHERE zipcode IN (SELECT zipcode FROM price_padded GROUP BY zipcode HAVING count(*) = 1)
),
price_months AS (
    SELECT zipcode, COLUMNS('^m[0-9]{4}_[0-9]{2}$') FROM price_kept
),
price_long AS (
    SELECT * FROM price_months
    UNPIVOT INCLUDE NULLS (cell FOR month_col IN (COLUMNS('^m[0-9]{4}_[0-9]{2}$')))
),
price_cells AS (
    SELECT zipcode,
           CAST((CAST(substr(month_col, 2, 4) AS INTEGER) - 2018) * 12
                + CAST(substr(month_col, 7, 2) AS INTEGER) - 3 AS INTEGER) AS period,
           cell
    FROM price_long
)
