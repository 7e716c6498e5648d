SELECT house_zipcode, CAST(date // 100 AS INTEGER) AS date, sum(count)::BIGINT AS count FROM zip_hour_views GROUP BY ALL
