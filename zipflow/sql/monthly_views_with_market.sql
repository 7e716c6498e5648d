WITH {valid_events}, {sales_cells}, {price_cells},
monthly AS (
    SELECT house_zipcode, date_trunc('month', event_ts) AS month, count(*) AS views FROM events GROUP BY ALL
),
keyed AS (
    SELECT *, CAST((year(month) - 2018) * 12 + month(month) - 3 AS INTEGER) AS period FROM monthly
)
SELECT k.house_zipcode, CAST(k.month AS DATE) AS month, k.views,
       CASE WHEN s.zipcode IS NULL THEN NULL ELSE coalesce(TRY_CAST(trim(s.cell) AS BIGINT), 0) END AS sales,
       TRY_CAST(trim(p.cell) AS DOUBLE) AS home_value
FROM keyed k
LEFT JOIN sales_cells s ON s.zipcode = k.house_zipcode AND s.period = k.period
LEFT JOIN price_cells p ON p.zipcode = k.house_zipcode AND p.period = k.period
