WITH trimmed AS (
    SELECT regexp_replace(entry, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS z FROM zip_catalog
)
SELECT DISTINCT CASE WHEN length(z) < 5 THEN lpad(z, 5, '0') ELSE z END AS zipcode FROM trimmed WHERE z <> ''
