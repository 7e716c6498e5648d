WITH {sales_cells}
SELECT DISTINCT zipcode FROM sales_kept ORDER BY zipcode
