SELECT house_zipcode, epoch_ms(strptime(CAST(date AS VARCHAR), '%Y%m%d%H')) AS epoch_ms, count AS views FROM zip_hour_views
