WITH /*@clean*/ long AS (
    SELECT 'geohash' AS "column", geohash AS value, is_train FROM prep
    UNION ALL SELECT 'geohash_prefix_3' AS "column", geohash_prefix_3 AS value, is_train FROM prep
    UNION ALL SELECT 'geohash_prefix_4' AS "column", geohash_prefix_4 AS value, is_train FROM prep
    UNION ALL SELECT 'geohash_prefix_5' AS "column", geohash_prefix_5 AS value, is_train FROM prep
    UNION ALL SELECT 'RoadType' AS "column", RoadType AS value, is_train FROM prep
    UNION ALL SELECT 'LargeVehicles' AS "column", LargeVehicles AS value, is_train FROM prep
    UNION ALL SELECT 'Landmarks' AS "column", Landmarks AS value, is_train FROM prep
    UNION ALL SELECT 'Weather' AS "column", Weather AS value, is_train FROM prep
    UNION ALL SELECT 'road_weather' AS "column", road_weather AS value, is_train FROM prep
),
counts AS (SELECT "column", value, count_if(is_train) AS train_rows, count_if(NOT is_train) AS test_rows
           FROM long GROUP BY "column", value)
SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS code,
       train_rows, test_rows
FROM counts
