WITH {sales_cells},
weights AS (SELECT period, zipcode, coalesce(TRY_CAST(trim(cell) AS BIGINT), 0) + 1 AS weight FROM sales_cells)
SELECT period, zipcode, weight,
       weight / sum(weight) OVER (PARTITION BY period) AS share,
       sum(weight) OVER (PARTITION BY period ORDER BY zipcode ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - weight AS lo,
       sum(weight) OVER (PARTITION BY period ORDER BY zipcode ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi
FROM weights
