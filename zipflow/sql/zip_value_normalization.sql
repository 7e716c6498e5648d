WITH {valid_events},
raw_zips AS (
    SELECT raw_house_zip AS raw FROM archive_fields WHERE j IS NOT NULL AND raw_house_zip IS NOT NULL
    UNION
    SELECT raw_user_zip FROM archive_fields WHERE j IS NOT NULL AND raw_user_zip IS NOT NULL
),
unbraced AS (
    SELECT raw, coalesce(nullif(regexp_extract(raw, '\{(\d+)\}', 1), ''), raw) AS u FROM raw_zips
)
SELECT raw, CASE WHEN length(u) < 5 THEN lpad(u, 5, '0') ELSE u END AS normalized FROM unbraced
