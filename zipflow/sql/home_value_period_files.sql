WITH {price_cells}
SELECT zipcode, period, TRY_CAST(trim(cell) AS DOUBLE) AS value FROM price_cells
