WITH /*@clean*/ x AS (SELECT 1)
SELECT is_train, "Index", geohash, "day", ts AS "timestamp", demand, road AS RoadType,
       lanes_txt AS NumberofLanes, lv AS LargeVehicles, lm AS Landmarks, temp_txt AS Temperature,
       wx AS Weather
FROM stacked
