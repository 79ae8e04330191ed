WITH /*@clean*/ long AS (
    SELECT 'geohash' AS "column", geohash AS value, is_train FROM prep WHERE is_train
    UNION ALL SELECT 'geohash_prefix_3' AS "column", geohash_prefix_3 AS value, is_train FROM prep WHERE is_train
    UNION ALL SELECT 'geohash_prefix_4' AS "column", geohash_prefix_4 AS value, is_train FROM prep WHERE is_train
    UNION ALL SELECT 'geohash_prefix_5' AS "column", geohash_prefix_5 AS value, is_train FROM prep WHERE is_train
    UNION ALL SELECT 'RoadType' AS "column", RoadType AS value, is_train FROM prep WHERE is_train
    UNION ALL SELECT 'LargeVehicles' AS "column", LargeVehicles AS value, is_train FROM prep WHERE is_train
    UNION ALL SELECT 'Landmarks' AS "column", Landmarks AS value, is_train FROM prep WHERE is_train
    UNION ALL SELECT 'Weather' AS "column", Weather AS value, is_train FROM prep WHERE is_train
    UNION ALL SELECT 'road_weather' AS "column", road_weather AS value, is_train FROM prep WHERE is_train
),
vocab AS (SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS code
          FROM (SELECT DISTINCT "column", value FROM long))
SELECT p."Index",
    coalesce((SELECT any_value(v.code) FROM vocab v WHERE v."column" = 'geohash' AND v.value = p.geohash), -1) AS geohash,
    coalesce((SELECT any_value(v.code) FROM vocab v WHERE v."column" = 'geohash_prefix_3' AND v.value = p.geohash_prefix_3), -1) AS geohash_prefix_3,
    coalesce((SELECT any_value(v.code) FROM vocab v WHERE v."column" = 'geohash_prefix_4' AND v.value = p.geohash_prefix_4), -1) AS geohash_prefix_4,
    coalesce((SELECT any_value(v.code) FROM vocab v WHERE v."column" = 'geohash_prefix_5' AND v.value = p.geohash_prefix_5), -1) AS geohash_prefix_5,
    coalesce((SELECT any_value(v.code) FROM vocab v WHERE v."column" = 'RoadType' AND v.value = p.RoadType), -1) AS RoadType,
    coalesce((SELECT any_value(v.code) FROM vocab v WHERE v."column" = 'LargeVehicles' AND v.value = p.LargeVehicles), -1) AS LargeVehicles,
    coalesce((SELECT any_value(v.code) FROM vocab v WHERE v."column" = 'Landmarks' AND v.value = p.Landmarks), -1) AS Landmarks,
    coalesce((SELECT any_value(v.code) FROM vocab v WHERE v."column" = 'Weather' AND v.value = p.Weather), -1) AS Weather,
    coalesce((SELECT any_value(v.code) FROM vocab v WHERE v."column" = 'road_weather' AND v.value = p.road_weather), -1) AS road_weather
FROM prep p WHERE NOT p.is_train
