WITH /*@clean*/ m AS (SELECT median(geo_lat) AS lat, median(geo_lon) AS lon FROM prep WHERE is_train)
SELECT is_train, "Index", coalesce(geo_lat, m.lat) AS geo_lat, coalesce(geo_lon, m.lon) AS geo_lon
FROM prep CROSS JOIN m
