WITH /*@clean*/ long AS (
    SELECT 'RoadType' AS "column", CAST(RoadType AS VARCHAR) AS level, demand FROM cleaned WHERE is_train
    UNION ALL SELECT 'Weather' AS "column", CAST(Weather AS VARCHAR) AS level, demand FROM cleaned WHERE is_train
    UNION ALL SELECT 'LargeVehicles' AS "column", CAST(LargeVehicles AS VARCHAR) AS level, demand FROM cleaned WHERE is_train
    UNION ALL SELECT 'Landmarks' AS "column", CAST(Landmarks AS VARCHAR) AS level, demand FROM cleaned WHERE is_train
    UNION ALL SELECT 'NumberofLanes' AS "column", CAST(NumberofLanes AS VARCHAR) AS level, demand FROM cleaned WHERE is_train
    UNION ALL SELECT 'is_peak_hour' AS "column", CAST(is_peak_hour AS VARCHAR) AS level, demand FROM cleaned WHERE is_train
),
per AS (SELECT "column", level, avg(demand) AS mean_demand, count(demand) AS "rows" FROM long GROUP BY "column", level)
SELECT *, CAST(row_number() OVER (PARTITION BY "column" ORDER BY mean_demand DESC NULLS LAST, level) AS INTEGER) AS "rank"
FROM per
