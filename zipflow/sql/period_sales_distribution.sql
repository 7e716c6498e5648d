WITH period_lines AS (
    SELECT file_name, regexp_replace(line, '\r+$', '') AS text FROM period_files
),
period_rows AS (
    SELECT CASE WHEN length(split_part(text, chr(9), 1)) < 5 THEN lpad(split_part(text, chr(9), 1), 5, '0')
                ELSE split_part(text, chr(9), 1) END AS zipcode,
           CAST(regexp_extract(file_name, '(\d+)\.txt$', 1) AS INTEGER) AS period,
           TRY_CAST(trim(split_part(text, chr(9), 2)) AS BIGINT) AS value
    FROM period_lines WHERE text <> ''
),
weights AS (SELECT period, zipcode, sum(value) AS weight FROM period_rows GROUP BY ALL)
SELECT period, zipcode, weight,
       weight / sum(weight) OVER (PARTITION BY period) AS share,
       sum(weight) OVER (PARTITION BY period ORDER BY zipcode ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - weight AS lo,
       sum(weight) OVER (PARTITION BY period ORDER BY zipcode ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi
FROM weights
