WITH /*@clean*/ x AS (SELECT 1)
SELECT is_train, "Index", geohash, geohash_prefix_3, geohash_prefix_4, geohash_prefix_5,
       geo_lat, geo_lon
FROM prep
