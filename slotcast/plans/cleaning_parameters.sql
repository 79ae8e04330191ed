WITH /*@clean*/ tr AS (SELECT * FROM prep WHERE is_train)
SELECT 'lane_fill' AS name, CAST(NULL AS VARCHAR) AS weather, CAST(NULL AS INTEGER) AS hour,
       median(lanes_num) AS value, count(lanes_num) AS "values" FROM tr HAVING count(lanes_num) > 0
UNION ALL
SELECT 'temp_global', NULL, NULL, median(temp_num), count(temp_num) FROM tr HAVING count(temp_num) > 0
UNION ALL
SELECT 'temp_cap_lo', NULL, NULL, quantile_cont(temp_num, 0.01), count(temp_num) FROM tr HAVING count(temp_num) > 0
UNION ALL
SELECT 'temp_cap_hi', NULL, NULL, quantile_cont(temp_num, 0.99), count(temp_num) FROM tr HAVING count(temp_num) > 0
UNION ALL
SELECT 'temp_weather', Weather, NULL, median(temp_num), count(temp_num) FROM tr
GROUP BY Weather HAVING count(temp_num) > 0
UNION ALL
SELECT 'temp_weather_hour', Weather, hour, median(temp_num), count(temp_num) FROM tr
GROUP BY Weather, hour HAVING count(temp_num) > 0
