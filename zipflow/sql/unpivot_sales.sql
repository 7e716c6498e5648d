WITH {sales_cells}
SELECT zipcode, period, coalesce(TRY_CAST(trim(cell) AS BIGINT), 0) + 1 AS value FROM sales_cells
