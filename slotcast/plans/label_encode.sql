WITH /*@clean*/ x AS (SELECT 1)
SELECT is_train, "Index",
    CAST(dense_rank() OVER (ORDER BY geohash) - 1 AS INTEGER) AS geohash,
    CAST(dense_rank() OVER (ORDER BY geohash_prefix_3) - 1 AS INTEGER) AS geohash_prefix_3,
    CAST(dense_rank() OVER (ORDER BY geohash_prefix_4) - 1 AS INTEGER) AS geohash_prefix_4,
    CAST(dense_rank() OVER (ORDER BY geohash_prefix_5) - 1 AS INTEGER) AS geohash_prefix_5,
    CAST(dense_rank() OVER (ORDER BY RoadType) - 1 AS INTEGER) AS RoadType,
    CAST(dense_rank() OVER (ORDER BY LargeVehicles) - 1 AS INTEGER) AS LargeVehicles,
    CAST(dense_rank() OVER (ORDER BY Landmarks) - 1 AS INTEGER) AS Landmarks,
    CAST(dense_rank() OVER (ORDER BY Weather) - 1 AS INTEGER) AS Weather,
    CAST(dense_rank() OVER (ORDER BY road_weather) - 1 AS INTEGER) AS road_weather
FROM prep
