WITH /*@clean*/ per AS (
    SELECT geohash, count(*) AS "rows", avg(demand) AS mean_demand, median(demand) AS median_demand,
           any_value(geo_lat) AS lat, any_value(geo_lon) AS lon
    FROM prep WHERE is_train GROUP BY geohash
)
SELECT geohash, "rows", mean_demand, median_demand, lat, lon, least(greatest("rows", 5), 80) AS marker_size,
       CAST(row_number() OVER (ORDER BY mean_demand DESC NULLS LAST, geohash) AS INTEGER) AS "rank"
FROM per
