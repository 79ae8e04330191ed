WITH /*@clean*/ ref AS (SELECT * FROM cleaned WHERE is_train AND "day" = 48)
SELECT 'hist_geo_time' AS profile, CAST(geohash AS VARCHAR) AS key1, CAST(time_index AS VARCHAR) AS key2, avg(demand) AS mean_demand, count(*) AS "rows" FROM ref GROUP BY ALL
UNION ALL
SELECT 'hist_geo_hour' AS profile, CAST(geohash AS VARCHAR) AS key1, CAST(hour AS VARCHAR) AS key2, avg(demand) AS mean_demand, count(*) AS "rows" FROM ref GROUP BY ALL
UNION ALL
SELECT 'hist_geo' AS profile, CAST(geohash AS VARCHAR) AS key1, CAST(NULL AS VARCHAR) AS key2, avg(demand) AS mean_demand, count(*) AS "rows" FROM ref GROUP BY ALL
UNION ALL
SELECT 'hist_prefix5_time' AS profile, CAST(geohash_prefix_5 AS VARCHAR) AS key1, CAST(time_index AS VARCHAR) AS key2, avg(demand) AS mean_demand, count(*) AS "rows" FROM ref GROUP BY ALL
UNION ALL
SELECT 'hist_prefix4_time' AS profile, CAST(geohash_prefix_4 AS VARCHAR) AS key1, CAST(time_index AS VARCHAR) AS key2, avg(demand) AS mean_demand, count(*) AS "rows" FROM ref GROUP BY ALL
UNION ALL
SELECT 'hist_road_weather_time' AS profile, CAST(road_weather AS VARCHAR) AS key1, CAST(time_index AS VARCHAR) AS key2, avg(demand) AS mean_demand, count(*) AS "rows" FROM ref GROUP BY ALL
UNION ALL
SELECT 'hist_lane_time' AS profile, CAST(NumberofLanes AS VARCHAR) AS key1, CAST(time_index AS VARCHAR) AS key2, avg(demand) AS mean_demand, count(*) AS "rows" FROM ref GROUP BY ALL
UNION ALL
SELECT 'hist_time' AS profile, CAST(time_index AS VARCHAR) AS key1, CAST(NULL AS VARCHAR) AS key2, avg(demand) AS mean_demand, count(*) AS "rows" FROM ref GROUP BY ALL
UNION ALL
SELECT 'hist_hour' AS profile, CAST(hour AS VARCHAR) AS key1, CAST(NULL AS VARCHAR) AS key2, avg(demand) AS mean_demand, count(*) AS "rows" FROM ref GROUP BY ALL
