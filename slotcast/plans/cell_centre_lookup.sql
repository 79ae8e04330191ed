WITH /*@clean*/ x AS (SELECT 1)
SELECT geohash, any_value(geo_lat) AS geo_lat, any_value(geo_lon) AS geo_lon, count(*) AS "rows"
FROM prep GROUP BY geohash
