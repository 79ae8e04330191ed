WITH /*@clean*/ t AS (SELECT * FROM cleaned WHERE is_train)
SELECT 'demand' AS col_a, 'demand' AS col_b, CASE WHEN regr_count("demand", "demand") >= 2 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "demand" END) > 0 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "demand" END) > 0 THEN corr("demand", "demand") END AS r, regr_count("demand", "demand") AS n FROM t
UNION ALL
SELECT 'demand' AS col_a, 'day' AS col_b, CASE WHEN regr_count("demand", "day") >= 2 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "demand" END) > 0 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "day" END) > 0 THEN corr("demand", "day") END AS r, regr_count("demand", "day") AS n FROM t
UNION ALL
SELECT 'demand' AS col_a, 'hour' AS col_b, CASE WHEN regr_count("demand", "hour") >= 2 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "demand" END) > 0 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "hour" END) > 0 THEN corr("demand", "hour") END AS r, regr_count("demand", "hour") AS n FROM t
UNION ALL
SELECT 'demand' AS col_a, 'minute' AS col_b, CASE WHEN regr_count("demand", "minute") >= 2 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "demand" END) > 0 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "minute" END) > 0 THEN corr("demand", "minute") END AS r, regr_count("demand", "minute") AS n FROM t
UNION ALL
SELECT 'demand' AS col_a, 'time_index' AS col_b, CASE WHEN regr_count("demand", "time_index") >= 2 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "demand" END) > 0 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "time_index" END) > 0 THEN corr("demand", "time_index") END AS r, regr_count("demand", "time_index") AS n FROM t
UNION ALL
SELECT 'demand' AS col_a, 'total_minutes' AS col_b, CASE WHEN regr_count("demand", "total_minutes") >= 2 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "demand" END) > 0 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "total_minutes" END) > 0 THEN corr("demand", "total_minutes") END AS r, regr_count("demand", "total_minutes") AS n FROM t
UNION ALL
SELECT 'demand' AS col_a, 'NumberofLanes' AS col_b, CASE WHEN regr_count("demand", "NumberofLanes") >= 2 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "demand" END) > 0 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "NumberofLanes" END) > 0 THEN corr("demand", "NumberofLanes") END AS r, regr_count("demand", "NumberofLanes") AS n FROM t
UNION ALL
SELECT 'demand' AS col_a, 'Temperature' AS col_b, CASE WHEN regr_count("demand", "Temperature") >= 2 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "demand" END) > 0 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "Temperature" END) > 0 THEN corr("demand", "Temperature") END AS r, regr_count("demand", "Temperature") AS n FROM t
UNION ALL
SELECT 'demand' AS col_a, 'temp_capped' AS col_b, CASE WHEN regr_count("demand", "temp_capped") >= 2 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "demand" END) > 0 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "temp_capped" END) > 0 THEN corr("demand", "temp_capped") END AS r, regr_count("demand", "temp_capped") AS n FROM t
UNION ALL
SELECT 'demand' AS col_a, 'geo_lat' AS col_b, CASE WHEN regr_count("demand", "geo_lat") >= 2 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "demand" END) > 0 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "geo_lat" END) > 0 THEN corr("demand", "geo_lat") END AS r, regr_count("demand", "geo_lat") AS n FROM t
UNION ALL
SELECT 'demand' AS col_a, 'geo_lon' AS col_b, CASE WHEN regr_count("demand", "geo_lon") >= 2 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "demand" END) > 0 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "geo_lon" END) > 0 THEN corr("demand", "geo_lon") END AS r, regr_count("demand", "geo_lon") AS n FROM t
UNION ALL
SELECT 'demand' AS col_a, 'large_vehicle_allowed' AS col_b, CASE WHEN regr_count("demand", "large_vehicle_allowed") >= 2 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "demand" END) > 0 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 THEN corr("demand", "large_vehicle_allowed") END AS r, regr_count("demand", "large_vehicle_allowed") AS n FROM t
UNION ALL
SELECT 'demand' AS col_a, 'has_landmark' AS col_b, CASE WHEN regr_count("demand", "has_landmark") >= 2 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "demand" END) > 0 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "has_landmark" END) > 0 THEN corr("demand", "has_landmark") END AS r, regr_count("demand", "has_landmark") AS n FROM t
UNION ALL
SELECT 'demand' AS col_a, 'is_peak_hour' AS col_b, CASE WHEN regr_count("demand", "is_peak_hour") >= 2 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "demand" END) > 0 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "is_peak_hour" END) > 0 THEN corr("demand", "is_peak_hour") END AS r, regr_count("demand", "is_peak_hour") AS n FROM t
UNION ALL
SELECT 'demand' AS col_a, 'is_morning_peak' AS col_b, CASE WHEN regr_count("demand", "is_morning_peak") >= 2 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "demand" END) > 0 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "is_morning_peak" END) > 0 THEN corr("demand", "is_morning_peak") END AS r, regr_count("demand", "is_morning_peak") AS n FROM t
UNION ALL
SELECT 'demand' AS col_a, 'is_evening_peak' AS col_b, CASE WHEN regr_count("demand", "is_evening_peak") >= 2 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "demand" END) > 0 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "is_evening_peak" END) > 0 THEN corr("demand", "is_evening_peak") END AS r, regr_count("demand", "is_evening_peak") AS n FROM t
UNION ALL
SELECT 'demand' AS col_a, 'is_late_night' AS col_b, CASE WHEN regr_count("demand", "is_late_night") >= 2 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "demand" END) > 0 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "is_late_night" END) > 0 THEN corr("demand", "is_late_night") END AS r, regr_count("demand", "is_late_night") AS n FROM t
UNION ALL
SELECT 'demand' AS col_a, 'lane_vehicle_interaction' AS col_b, CASE WHEN regr_count("demand", "lane_vehicle_interaction") >= 2 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "demand" END) > 0 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 THEN corr("demand", "lane_vehicle_interaction") END AS r, regr_count("demand", "lane_vehicle_interaction") AS n FROM t
UNION ALL
SELECT 'demand' AS col_a, 'peak_lane_interaction' AS col_b, CASE WHEN regr_count("demand", "peak_lane_interaction") >= 2 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "demand" END) > 0 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "peak_lane_interaction" END) > 0 THEN corr("demand", "peak_lane_interaction") END AS r, regr_count("demand", "peak_lane_interaction") AS n FROM t
UNION ALL
SELECT 'day' AS col_a, 'demand' AS col_b, CASE WHEN regr_count("day", "demand") >= 2 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "day" END) > 0 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "demand" END) > 0 THEN corr("day", "demand") END AS r, regr_count("day", "demand") AS n FROM t
UNION ALL
SELECT 'day' AS col_a, 'day' AS col_b, CASE WHEN regr_count("day", "day") >= 2 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "day" END) > 0 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "day" END) > 0 THEN corr("day", "day") END AS r, regr_count("day", "day") AS n FROM t
UNION ALL
SELECT 'day' AS col_a, 'hour' AS col_b, CASE WHEN regr_count("day", "hour") >= 2 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "day" END) > 0 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "hour" END) > 0 THEN corr("day", "hour") END AS r, regr_count("day", "hour") AS n FROM t
UNION ALL
SELECT 'day' AS col_a, 'minute' AS col_b, CASE WHEN regr_count("day", "minute") >= 2 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "day" END) > 0 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "minute" END) > 0 THEN corr("day", "minute") END AS r, regr_count("day", "minute") AS n FROM t
UNION ALL
SELECT 'day' AS col_a, 'time_index' AS col_b, CASE WHEN regr_count("day", "time_index") >= 2 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "day" END) > 0 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "time_index" END) > 0 THEN corr("day", "time_index") END AS r, regr_count("day", "time_index") AS n FROM t
UNION ALL
SELECT 'day' AS col_a, 'total_minutes' AS col_b, CASE WHEN regr_count("day", "total_minutes") >= 2 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "day" END) > 0 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "total_minutes" END) > 0 THEN corr("day", "total_minutes") END AS r, regr_count("day", "total_minutes") AS n FROM t
UNION ALL
SELECT 'day' AS col_a, 'NumberofLanes' AS col_b, CASE WHEN regr_count("day", "NumberofLanes") >= 2 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "day" END) > 0 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "NumberofLanes" END) > 0 THEN corr("day", "NumberofLanes") END AS r, regr_count("day", "NumberofLanes") AS n FROM t
UNION ALL
SELECT 'day' AS col_a, 'Temperature' AS col_b, CASE WHEN regr_count("day", "Temperature") >= 2 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "day" END) > 0 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "Temperature" END) > 0 THEN corr("day", "Temperature") END AS r, regr_count("day", "Temperature") AS n FROM t
UNION ALL
SELECT 'day' AS col_a, 'temp_capped' AS col_b, CASE WHEN regr_count("day", "temp_capped") >= 2 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "day" END) > 0 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "temp_capped" END) > 0 THEN corr("day", "temp_capped") END AS r, regr_count("day", "temp_capped") AS n FROM t
UNION ALL
SELECT 'day' AS col_a, 'geo_lat' AS col_b, CASE WHEN regr_count("day", "geo_lat") >= 2 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "day" END) > 0 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "geo_lat" END) > 0 THEN corr("day", "geo_lat") END AS r, regr_count("day", "geo_lat") AS n FROM t
UNION ALL
SELECT 'day' AS col_a, 'geo_lon' AS col_b, CASE WHEN regr_count("day", "geo_lon") >= 2 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "day" END) > 0 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "geo_lon" END) > 0 THEN corr("day", "geo_lon") END AS r, regr_count("day", "geo_lon") AS n FROM t
UNION ALL
SELECT 'day' AS col_a, 'large_vehicle_allowed' AS col_b, CASE WHEN regr_count("day", "large_vehicle_allowed") >= 2 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "day" END) > 0 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 THEN corr("day", "large_vehicle_allowed") END AS r, regr_count("day", "large_vehicle_allowed") AS n FROM t
UNION ALL
SELECT 'day' AS col_a, 'has_landmark' AS col_b, CASE WHEN regr_count("day", "has_landmark") >= 2 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "day" END) > 0 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "has_landmark" END) > 0 THEN corr("day", "has_landmark") END AS r, regr_count("day", "has_landmark") AS n FROM t
UNION ALL
SELECT 'day' AS col_a, 'is_peak_hour' AS col_b, CASE WHEN regr_count("day", "is_peak_hour") >= 2 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "day" END) > 0 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "is_peak_hour" END) > 0 THEN corr("day", "is_peak_hour") END AS r, regr_count("day", "is_peak_hour") AS n FROM t
UNION ALL
SELECT 'day' AS col_a, 'is_morning_peak' AS col_b, CASE WHEN regr_count("day", "is_morning_peak") >= 2 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "day" END) > 0 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "is_morning_peak" END) > 0 THEN corr("day", "is_morning_peak") END AS r, regr_count("day", "is_morning_peak") AS n FROM t
UNION ALL
SELECT 'day' AS col_a, 'is_evening_peak' AS col_b, CASE WHEN regr_count("day", "is_evening_peak") >= 2 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "day" END) > 0 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "is_evening_peak" END) > 0 THEN corr("day", "is_evening_peak") END AS r, regr_count("day", "is_evening_peak") AS n FROM t
UNION ALL
SELECT 'day' AS col_a, 'is_late_night' AS col_b, CASE WHEN regr_count("day", "is_late_night") >= 2 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "day" END) > 0 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "is_late_night" END) > 0 THEN corr("day", "is_late_night") END AS r, regr_count("day", "is_late_night") AS n FROM t
UNION ALL
SELECT 'day' AS col_a, 'lane_vehicle_interaction' AS col_b, CASE WHEN regr_count("day", "lane_vehicle_interaction") >= 2 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "day" END) > 0 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 THEN corr("day", "lane_vehicle_interaction") END AS r, regr_count("day", "lane_vehicle_interaction") AS n FROM t
UNION ALL
SELECT 'day' AS col_a, 'peak_lane_interaction' AS col_b, CASE WHEN regr_count("day", "peak_lane_interaction") >= 2 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "day" END) > 0 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "peak_lane_interaction" END) > 0 THEN corr("day", "peak_lane_interaction") END AS r, regr_count("day", "peak_lane_interaction") AS n FROM t
UNION ALL
SELECT 'hour' AS col_a, 'demand' AS col_b, CASE WHEN regr_count("hour", "demand") >= 2 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "hour" END) > 0 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "demand" END) > 0 THEN corr("hour", "demand") END AS r, regr_count("hour", "demand") AS n FROM t
UNION ALL
SELECT 'hour' AS col_a, 'day' AS col_b, CASE WHEN regr_count("hour", "day") >= 2 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "hour" END) > 0 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "day" END) > 0 THEN corr("hour", "day") END AS r, regr_count("hour", "day") AS n FROM t
UNION ALL
SELECT 'hour' AS col_a, 'hour' AS col_b, CASE WHEN regr_count("hour", "hour") >= 2 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "hour" END) > 0 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "hour" END) > 0 THEN corr("hour", "hour") END AS r, regr_count("hour", "hour") AS n FROM t
UNION ALL
SELECT 'hour' AS col_a, 'minute' AS col_b, CASE WHEN regr_count("hour", "minute") >= 2 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "hour" END) > 0 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "minute" END) > 0 THEN corr("hour", "minute") END AS r, regr_count("hour", "minute") AS n FROM t
UNION ALL
SELECT 'hour' AS col_a, 'time_index' AS col_b, CASE WHEN regr_count("hour", "time_index") >= 2 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "hour" END) > 0 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "time_index" END) > 0 THEN corr("hour", "time_index") END AS r, regr_count("hour", "time_index") AS n FROM t
UNION ALL
SELECT 'hour' AS col_a, 'total_minutes' AS col_b, CASE WHEN regr_count("hour", "total_minutes") >= 2 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "hour" END) > 0 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "total_minutes" END) > 0 THEN corr("hour", "total_minutes") END AS r, regr_count("hour", "total_minutes") AS n FROM t
UNION ALL
SELECT 'hour' AS col_a, 'NumberofLanes' AS col_b, CASE WHEN regr_count("hour", "NumberofLanes") >= 2 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "hour" END) > 0 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "NumberofLanes" END) > 0 THEN corr("hour", "NumberofLanes") END AS r, regr_count("hour", "NumberofLanes") AS n FROM t
UNION ALL
SELECT 'hour' AS col_a, 'Temperature' AS col_b, CASE WHEN regr_count("hour", "Temperature") >= 2 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "hour" END) > 0 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "Temperature" END) > 0 THEN corr("hour", "Temperature") END AS r, regr_count("hour", "Temperature") AS n FROM t
UNION ALL
SELECT 'hour' AS col_a, 'temp_capped' AS col_b, CASE WHEN regr_count("hour", "temp_capped") >= 2 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "hour" END) > 0 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "temp_capped" END) > 0 THEN corr("hour", "temp_capped") END AS r, regr_count("hour", "temp_capped") AS n FROM t
UNION ALL
SELECT 'hour' AS col_a, 'geo_lat' AS col_b, CASE WHEN regr_count("hour", "geo_lat") >= 2 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "hour" END) > 0 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "geo_lat" END) > 0 THEN corr("hour", "geo_lat") END AS r, regr_count("hour", "geo_lat") AS n FROM t
UNION ALL
SELECT 'hour' AS col_a, 'geo_lon' AS col_b, CASE WHEN regr_count("hour", "geo_lon") >= 2 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "hour" END) > 0 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "geo_lon" END) > 0 THEN corr("hour", "geo_lon") END AS r, regr_count("hour", "geo_lon") AS n FROM t
UNION ALL
SELECT 'hour' AS col_a, 'large_vehicle_allowed' AS col_b, CASE WHEN regr_count("hour", "large_vehicle_allowed") >= 2 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "hour" END) > 0 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 THEN corr("hour", "large_vehicle_allowed") END AS r, regr_count("hour", "large_vehicle_allowed") AS n FROM t
UNION ALL
SELECT 'hour' AS col_a, 'has_landmark' AS col_b, CASE WHEN regr_count("hour", "has_landmark") >= 2 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "hour" END) > 0 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "has_landmark" END) > 0 THEN corr("hour", "has_landmark") END AS r, regr_count("hour", "has_landmark") AS n FROM t
UNION ALL
SELECT 'hour' AS col_a, 'is_peak_hour' AS col_b, CASE WHEN regr_count("hour", "is_peak_hour") >= 2 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "hour" END) > 0 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "is_peak_hour" END) > 0 THEN corr("hour", "is_peak_hour") END AS r, regr_count("hour", "is_peak_hour") AS n FROM t
UNION ALL
SELECT 'hour' AS col_a, 'is_morning_peak' AS col_b, CASE WHEN regr_count("hour", "is_morning_peak") >= 2 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "hour" END) > 0 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "is_morning_peak" END) > 0 THEN corr("hour", "is_morning_peak") END AS r, regr_count("hour", "is_morning_peak") AS n FROM t
UNION ALL
SELECT 'hour' AS col_a, 'is_evening_peak' AS col_b, CASE WHEN regr_count("hour", "is_evening_peak") >= 2 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "hour" END) > 0 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "is_evening_peak" END) > 0 THEN corr("hour", "is_evening_peak") END AS r, regr_count("hour", "is_evening_peak") AS n FROM t
UNION ALL
SELECT 'hour' AS col_a, 'is_late_night' AS col_b, CASE WHEN regr_count("hour", "is_late_night") >= 2 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "hour" END) > 0 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "is_late_night" END) > 0 THEN corr("hour", "is_late_night") END AS r, regr_count("hour", "is_late_night") AS n FROM t
UNION ALL
SELECT 'hour' AS col_a, 'lane_vehicle_interaction' AS col_b, CASE WHEN regr_count("hour", "lane_vehicle_interaction") >= 2 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "hour" END) > 0 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 THEN corr("hour", "lane_vehicle_interaction") END AS r, regr_count("hour", "lane_vehicle_interaction") AS n FROM t
UNION ALL
SELECT 'hour' AS col_a, 'peak_lane_interaction' AS col_b, CASE WHEN regr_count("hour", "peak_lane_interaction") >= 2 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "hour" END) > 0 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "peak_lane_interaction" END) > 0 THEN corr("hour", "peak_lane_interaction") END AS r, regr_count("hour", "peak_lane_interaction") AS n FROM t
UNION ALL
SELECT 'minute' AS col_a, 'demand' AS col_b, CASE WHEN regr_count("minute", "demand") >= 2 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "minute" END) > 0 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "demand" END) > 0 THEN corr("minute", "demand") END AS r, regr_count("minute", "demand") AS n FROM t
UNION ALL
SELECT 'minute' AS col_a, 'day' AS col_b, CASE WHEN regr_count("minute", "day") >= 2 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "minute" END) > 0 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "day" END) > 0 THEN corr("minute", "day") END AS r, regr_count("minute", "day") AS n FROM t
UNION ALL
SELECT 'minute' AS col_a, 'hour' AS col_b, CASE WHEN regr_count("minute", "hour") >= 2 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "minute" END) > 0 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "hour" END) > 0 THEN corr("minute", "hour") END AS r, regr_count("minute", "hour") AS n FROM t
UNION ALL
SELECT 'minute' AS col_a, 'minute' AS col_b, CASE WHEN regr_count("minute", "minute") >= 2 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "minute" END) > 0 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "minute" END) > 0 THEN corr("minute", "minute") END AS r, regr_count("minute", "minute") AS n FROM t
UNION ALL
SELECT 'minute' AS col_a, 'time_index' AS col_b, CASE WHEN regr_count("minute", "time_index") >= 2 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "minute" END) > 0 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "time_index" END) > 0 THEN corr("minute", "time_index") END AS r, regr_count("minute", "time_index") AS n FROM t
UNION ALL
SELECT 'minute' AS col_a, 'total_minutes' AS col_b, CASE WHEN regr_count("minute", "total_minutes") >= 2 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "minute" END) > 0 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "total_minutes" END) > 0 THEN corr("minute", "total_minutes") END AS r, regr_count("minute", "total_minutes") AS n FROM t
UNION ALL
SELECT 'minute' AS col_a, 'NumberofLanes' AS col_b, CASE WHEN regr_count("minute", "NumberofLanes") >= 2 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "minute" END) > 0 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "NumberofLanes" END) > 0 THEN corr("minute", "NumberofLanes") END AS r, regr_count("minute", "NumberofLanes") AS n FROM t
UNION ALL
SELECT 'minute' AS col_a, 'Temperature' AS col_b, CASE WHEN regr_count("minute", "Temperature") >= 2 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "minute" END) > 0 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "Temperature" END) > 0 THEN corr("minute", "Temperature") END AS r, regr_count("minute", "Temperature") AS n FROM t
UNION ALL
SELECT 'minute' AS col_a, 'temp_capped' AS col_b, CASE WHEN regr_count("minute", "temp_capped") >= 2 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "minute" END) > 0 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "temp_capped" END) > 0 THEN corr("minute", "temp_capped") END AS r, regr_count("minute", "temp_capped") AS n FROM t
UNION ALL
SELECT 'minute' AS col_a, 'geo_lat' AS col_b, CASE WHEN regr_count("minute", "geo_lat") >= 2 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "minute" END) > 0 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "geo_lat" END) > 0 THEN corr("minute", "geo_lat") END AS r, regr_count("minute", "geo_lat") AS n FROM t
UNION ALL
SELECT 'minute' AS col_a, 'geo_lon' AS col_b, CASE WHEN regr_count("minute", "geo_lon") >= 2 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "minute" END) > 0 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "geo_lon" END) > 0 THEN corr("minute", "geo_lon") END AS r, regr_count("minute", "geo_lon") AS n FROM t
UNION ALL
SELECT 'minute' AS col_a, 'large_vehicle_allowed' AS col_b, CASE WHEN regr_count("minute", "large_vehicle_allowed") >= 2 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "minute" END) > 0 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 THEN corr("minute", "large_vehicle_allowed") END AS r, regr_count("minute", "large_vehicle_allowed") AS n FROM t
UNION ALL
SELECT 'minute' AS col_a, 'has_landmark' AS col_b, CASE WHEN regr_count("minute", "has_landmark") >= 2 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "minute" END) > 0 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "has_landmark" END) > 0 THEN corr("minute", "has_landmark") END AS r, regr_count("minute", "has_landmark") AS n FROM t
UNION ALL
SELECT 'minute' AS col_a, 'is_peak_hour' AS col_b, CASE WHEN regr_count("minute", "is_peak_hour") >= 2 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "minute" END) > 0 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "is_peak_hour" END) > 0 THEN corr("minute", "is_peak_hour") END AS r, regr_count("minute", "is_peak_hour") AS n FROM t
UNION ALL
SELECT 'minute' AS col_a, 'is_morning_peak' AS col_b, CASE WHEN regr_count("minute", "is_morning_peak") >= 2 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "minute" END) > 0 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "is_morning_peak" END) > 0 THEN corr("minute", "is_morning_peak") END AS r, regr_count("minute", "is_morning_peak") AS n FROM t
UNION ALL
SELECT 'minute' AS col_a, 'is_evening_peak' AS col_b, CASE WHEN regr_count("minute", "is_evening_peak") >= 2 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "minute" END) > 0 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "is_evening_peak" END) > 0 THEN corr("minute", "is_evening_peak") END AS r, regr_count("minute", "is_evening_peak") AS n FROM t
UNION ALL
SELECT 'minute' AS col_a, 'is_late_night' AS col_b, CASE WHEN regr_count("minute", "is_late_night") >= 2 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "minute" END) > 0 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "is_late_night" END) > 0 THEN corr("minute", "is_late_night") END AS r, regr_count("minute", "is_late_night") AS n FROM t
UNION ALL
SELECT 'minute' AS col_a, 'lane_vehicle_interaction' AS col_b, CASE WHEN regr_count("minute", "lane_vehicle_interaction") >= 2 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "minute" END) > 0 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 THEN corr("minute", "lane_vehicle_interaction") END AS r, regr_count("minute", "lane_vehicle_interaction") AS n FROM t
UNION ALL
SELECT 'minute' AS col_a, 'peak_lane_interaction' AS col_b, CASE WHEN regr_count("minute", "peak_lane_interaction") >= 2 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "minute" END) > 0 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "peak_lane_interaction" END) > 0 THEN corr("minute", "peak_lane_interaction") END AS r, regr_count("minute", "peak_lane_interaction") AS n FROM t
UNION ALL
SELECT 'time_index' AS col_a, 'demand' AS col_b, CASE WHEN regr_count("time_index", "demand") >= 2 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "time_index" END) > 0 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "demand" END) > 0 THEN corr("time_index", "demand") END AS r, regr_count("time_index", "demand") AS n FROM t
UNION ALL
SELECT 'time_index' AS col_a, 'day' AS col_b, CASE WHEN regr_count("time_index", "day") >= 2 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "time_index" END) > 0 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "day" END) > 0 THEN corr("time_index", "day") END AS r, regr_count("time_index", "day") AS n FROM t
UNION ALL
SELECT 'time_index' AS col_a, 'hour' AS col_b, CASE WHEN regr_count("time_index", "hour") >= 2 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "time_index" END) > 0 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "hour" END) > 0 THEN corr("time_index", "hour") END AS r, regr_count("time_index", "hour") AS n FROM t
UNION ALL
SELECT 'time_index' AS col_a, 'minute' AS col_b, CASE WHEN regr_count("time_index", "minute") >= 2 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "time_index" END) > 0 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "minute" END) > 0 THEN corr("time_index", "minute") END AS r, regr_count("time_index", "minute") AS n FROM t
UNION ALL
SELECT 'time_index' AS col_a, 'time_index' AS col_b, CASE WHEN regr_count("time_index", "time_index") >= 2 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "time_index" END) > 0 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "time_index" END) > 0 THEN corr("time_index", "time_index") END AS r, regr_count("time_index", "time_index") AS n FROM t
UNION ALL
SELECT 'time_index' AS col_a, 'total_minutes' AS col_b, CASE WHEN regr_count("time_index", "total_minutes") >= 2 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "time_index" END) > 0 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "total_minutes" END) > 0 THEN corr("time_index", "total_minutes") END AS r, regr_count("time_index", "total_minutes") AS n FROM t
UNION ALL
SELECT 'time_index' AS col_a, 'NumberofLanes' AS col_b, CASE WHEN regr_count("time_index", "NumberofLanes") >= 2 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "time_index" END) > 0 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "NumberofLanes" END) > 0 THEN corr("time_index", "NumberofLanes") END AS r, regr_count("time_index", "NumberofLanes") AS n FROM t
UNION ALL
SELECT 'time_index' AS col_a, 'Temperature' AS col_b, CASE WHEN regr_count("time_index", "Temperature") >= 2 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "time_index" END) > 0 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "Temperature" END) > 0 THEN corr("time_index", "Temperature") END AS r, regr_count("time_index", "Temperature") AS n FROM t
UNION ALL
SELECT 'time_index' AS col_a, 'temp_capped' AS col_b, CASE WHEN regr_count("time_index", "temp_capped") >= 2 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "time_index" END) > 0 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "temp_capped" END) > 0 THEN corr("time_index", "temp_capped") END AS r, regr_count("time_index", "temp_capped") AS n FROM t
UNION ALL
SELECT 'time_index' AS col_a, 'geo_lat' AS col_b, CASE WHEN regr_count("time_index", "geo_lat") >= 2 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "time_index" END) > 0 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "geo_lat" END) > 0 THEN corr("time_index", "geo_lat") END AS r, regr_count("time_index", "geo_lat") AS n FROM t
UNION ALL
SELECT 'time_index' AS col_a, 'geo_lon' AS col_b, CASE WHEN regr_count("time_index", "geo_lon") >= 2 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "time_index" END) > 0 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "geo_lon" END) > 0 THEN corr("time_index", "geo_lon") END AS r, regr_count("time_index", "geo_lon") AS n FROM t
UNION ALL
SELECT 'time_index' AS col_a, 'large_vehicle_allowed' AS col_b, CASE WHEN regr_count("time_index", "large_vehicle_allowed") >= 2 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "time_index" END) > 0 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 THEN corr("time_index", "large_vehicle_allowed") END AS r, regr_count("time_index", "large_vehicle_allowed") AS n FROM t
UNION ALL
SELECT 'time_index' AS col_a, 'has_landmark' AS col_b, CASE WHEN regr_count("time_index", "has_landmark") >= 2 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "time_index" END) > 0 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "has_landmark" END) > 0 THEN corr("time_index", "has_landmark") END AS r, regr_count("time_index", "has_landmark") AS n FROM t
UNION ALL
SELECT 'time_index' AS col_a, 'is_peak_hour' AS col_b, CASE WHEN regr_count("time_index", "is_peak_hour") >= 2 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "time_index" END) > 0 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "is_peak_hour" END) > 0 THEN corr("time_index", "is_peak_hour") END AS r, regr_count("time_index", "is_peak_hour") AS n FROM t
UNION ALL
SELECT 'time_index' AS col_a, 'is_morning_peak' AS col_b, CASE WHEN regr_count("time_index", "is_morning_peak") >= 2 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "time_index" END) > 0 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "is_morning_peak" END) > 0 THEN corr("time_index", "is_morning_peak") END AS r, regr_count("time_index", "is_morning_peak") AS n FROM t
UNION ALL
SELECT 'time_index' AS col_a, 'is_evening_peak' AS col_b, CASE WHEN regr_count("time_index", "is_evening_peak") >= 2 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "time_index" END) > 0 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "is_evening_peak" END) > 0 THEN corr("time_index", "is_evening_peak") END AS r, regr_count("time_index", "is_evening_peak") AS n FROM t
UNION ALL
SELECT 'time_index' AS col_a, 'is_late_night' AS col_b, CASE WHEN regr_count("time_index", "is_late_night") >= 2 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "time_index" END) > 0 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "is_late_night" END) > 0 THEN corr("time_index", "is_late_night") END AS r, regr_count("time_index", "is_late_night") AS n FROM t
UNION ALL
SELECT 'time_index' AS col_a, 'lane_vehicle_interaction' AS col_b, CASE WHEN regr_count("time_index", "lane_vehicle_interaction") >= 2 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "time_index" END) > 0 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 THEN corr("time_index", "lane_vehicle_interaction") END AS r, regr_count("time_index", "lane_vehicle_interaction") AS n FROM t
UNION ALL
SELECT 'time_index' AS col_a, 'peak_lane_interaction' AS col_b, CASE WHEN regr_count("time_index", "peak_lane_interaction") >= 2 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "time_index" END) > 0 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "peak_lane_interaction" END) > 0 THEN corr("time_index", "peak_lane_interaction") END AS r, regr_count("time_index", "peak_lane_interaction") AS n FROM t
UNION ALL
SELECT 'total_minutes' AS col_a, 'demand' AS col_b, CASE WHEN regr_count("total_minutes", "demand") >= 2 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "total_minutes" END) > 0 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "demand" END) > 0 THEN corr("total_minutes", "demand") END AS r, regr_count("total_minutes", "demand") AS n FROM t
UNION ALL
SELECT 'total_minutes' AS col_a, 'day' AS col_b, CASE WHEN regr_count("total_minutes", "day") >= 2 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "total_minutes" END) > 0 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "day" END) > 0 THEN corr("total_minutes", "day") END AS r, regr_count("total_minutes", "day") AS n FROM t
UNION ALL
SELECT 'total_minutes' AS col_a, 'hour' AS col_b, CASE WHEN regr_count("total_minutes", "hour") >= 2 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "total_minutes" END) > 0 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "hour" END) > 0 THEN corr("total_minutes", "hour") END AS r, regr_count("total_minutes", "hour") AS n FROM t
UNION ALL
SELECT 'total_minutes' AS col_a, 'minute' AS col_b, CASE WHEN regr_count("total_minutes", "minute") >= 2 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "total_minutes" END) > 0 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "minute" END) > 0 THEN corr("total_minutes", "minute") END AS r, regr_count("total_minutes", "minute") AS n FROM t
UNION ALL
SELECT 'total_minutes' AS col_a, 'time_index' AS col_b, CASE WHEN regr_count("total_minutes", "time_index") >= 2 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "total_minutes" END) > 0 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "time_index" END) > 0 THEN corr("total_minutes", "time_index") END AS r, regr_count("total_minutes", "time_index") AS n FROM t
UNION ALL
SELECT 'total_minutes' AS col_a, 'total_minutes' AS col_b, CASE WHEN regr_count("total_minutes", "total_minutes") >= 2 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "total_minutes" END) > 0 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "total_minutes" END) > 0 THEN corr("total_minutes", "total_minutes") END AS r, regr_count("total_minutes", "total_minutes") AS n FROM t
UNION ALL
SELECT 'total_minutes' AS col_a, 'NumberofLanes' AS col_b, CASE WHEN regr_count("total_minutes", "NumberofLanes") >= 2 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "total_minutes" END) > 0 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "NumberofLanes" END) > 0 THEN corr("total_minutes", "NumberofLanes") END AS r, regr_count("total_minutes", "NumberofLanes") AS n FROM t
UNION ALL
SELECT 'total_minutes' AS col_a, 'Temperature' AS col_b, CASE WHEN regr_count("total_minutes", "Temperature") >= 2 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "total_minutes" END) > 0 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "Temperature" END) > 0 THEN corr("total_minutes", "Temperature") END AS r, regr_count("total_minutes", "Temperature") AS n FROM t
UNION ALL
SELECT 'total_minutes' AS col_a, 'temp_capped' AS col_b, CASE WHEN regr_count("total_minutes", "temp_capped") >= 2 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "total_minutes" END) > 0 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "temp_capped" END) > 0 THEN corr("total_minutes", "temp_capped") END AS r, regr_count("total_minutes", "temp_capped") AS n FROM t
UNION ALL
SELECT 'total_minutes' AS col_a, 'geo_lat' AS col_b, CASE WHEN regr_count("total_minutes", "geo_lat") >= 2 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "total_minutes" END) > 0 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "geo_lat" END) > 0 THEN corr("total_minutes", "geo_lat") END AS r, regr_count("total_minutes", "geo_lat") AS n FROM t
UNION ALL
SELECT 'total_minutes' AS col_a, 'geo_lon' AS col_b, CASE WHEN regr_count("total_minutes", "geo_lon") >= 2 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "total_minutes" END) > 0 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "geo_lon" END) > 0 THEN corr("total_minutes", "geo_lon") END AS r, regr_count("total_minutes", "geo_lon") AS n FROM t
UNION ALL
SELECT 'total_minutes' AS col_a, 'large_vehicle_allowed' AS col_b, CASE WHEN regr_count("total_minutes", "large_vehicle_allowed") >= 2 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "total_minutes" END) > 0 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 THEN corr("total_minutes", "large_vehicle_allowed") END AS r, regr_count("total_minutes", "large_vehicle_allowed") AS n FROM t
UNION ALL
SELECT 'total_minutes' AS col_a, 'has_landmark' AS col_b, CASE WHEN regr_count("total_minutes", "has_landmark") >= 2 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "total_minutes" END) > 0 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "has_landmark" END) > 0 THEN corr("total_minutes", "has_landmark") END AS r, regr_count("total_minutes", "has_landmark") AS n FROM t
UNION ALL
SELECT 'total_minutes' AS col_a, 'is_peak_hour' AS col_b, CASE WHEN regr_count("total_minutes", "is_peak_hour") >= 2 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "total_minutes" END) > 0 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "is_peak_hour" END) > 0 THEN corr("total_minutes", "is_peak_hour") END AS r, regr_count("total_minutes", "is_peak_hour") AS n FROM t
UNION ALL
SELECT 'total_minutes' AS col_a, 'is_morning_peak' AS col_b, CASE WHEN regr_count("total_minutes", "is_morning_peak") >= 2 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "total_minutes" END) > 0 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "is_morning_peak" END) > 0 THEN corr("total_minutes", "is_morning_peak") END AS r, regr_count("total_minutes", "is_morning_peak") AS n FROM t
UNION ALL
SELECT 'total_minutes' AS col_a, 'is_evening_peak' AS col_b, CASE WHEN regr_count("total_minutes", "is_evening_peak") >= 2 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "total_minutes" END) > 0 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "is_evening_peak" END) > 0 THEN corr("total_minutes", "is_evening_peak") END AS r, regr_count("total_minutes", "is_evening_peak") AS n FROM t
UNION ALL
SELECT 'total_minutes' AS col_a, 'is_late_night' AS col_b, CASE WHEN regr_count("total_minutes", "is_late_night") >= 2 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "total_minutes" END) > 0 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "is_late_night" END) > 0 THEN corr("total_minutes", "is_late_night") END AS r, regr_count("total_minutes", "is_late_night") AS n FROM t
UNION ALL
SELECT 'total_minutes' AS col_a, 'lane_vehicle_interaction' AS col_b, CASE WHEN regr_count("total_minutes", "lane_vehicle_interaction") >= 2 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "total_minutes" END) > 0 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 THEN corr("total_minutes", "lane_vehicle_interaction") END AS r, regr_count("total_minutes", "lane_vehicle_interaction") AS n FROM t
UNION ALL
SELECT 'total_minutes' AS col_a, 'peak_lane_interaction' AS col_b, CASE WHEN regr_count("total_minutes", "peak_lane_interaction") >= 2 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "total_minutes" END) > 0 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "peak_lane_interaction" END) > 0 THEN corr("total_minutes", "peak_lane_interaction") END AS r, regr_count("total_minutes", "peak_lane_interaction") AS n FROM t
UNION ALL
SELECT 'NumberofLanes' AS col_a, 'demand' AS col_b, CASE WHEN regr_count("NumberofLanes", "demand") >= 2 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "NumberofLanes" END) > 0 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "demand" END) > 0 THEN corr("NumberofLanes", "demand") END AS r, regr_count("NumberofLanes", "demand") AS n FROM t
UNION ALL
SELECT 'NumberofLanes' AS col_a, 'day' AS col_b, CASE WHEN regr_count("NumberofLanes", "day") >= 2 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "NumberofLanes" END) > 0 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "day" END) > 0 THEN corr("NumberofLanes", "day") END AS r, regr_count("NumberofLanes", "day") AS n FROM t
UNION ALL
SELECT 'NumberofLanes' AS col_a, 'hour' AS col_b, CASE WHEN regr_count("NumberofLanes", "hour") >= 2 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "NumberofLanes" END) > 0 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "hour" END) > 0 THEN corr("NumberofLanes", "hour") END AS r, regr_count("NumberofLanes", "hour") AS n FROM t
UNION ALL
SELECT 'NumberofLanes' AS col_a, 'minute' AS col_b, CASE WHEN regr_count("NumberofLanes", "minute") >= 2 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "NumberofLanes" END) > 0 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "minute" END) > 0 THEN corr("NumberofLanes", "minute") END AS r, regr_count("NumberofLanes", "minute") AS n FROM t
UNION ALL
SELECT 'NumberofLanes' AS col_a, 'time_index' AS col_b, CASE WHEN regr_count("NumberofLanes", "time_index") >= 2 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "NumberofLanes" END) > 0 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "time_index" END) > 0 THEN corr("NumberofLanes", "time_index") END AS r, regr_count("NumberofLanes", "time_index") AS n FROM t
UNION ALL
SELECT 'NumberofLanes' AS col_a, 'total_minutes' AS col_b, CASE WHEN regr_count("NumberofLanes", "total_minutes") >= 2 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "NumberofLanes" END) > 0 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "total_minutes" END) > 0 THEN corr("NumberofLanes", "total_minutes") END AS r, regr_count("NumberofLanes", "total_minutes") AS n FROM t
UNION ALL
SELECT 'NumberofLanes' AS col_a, 'NumberofLanes' AS col_b, CASE WHEN regr_count("NumberofLanes", "NumberofLanes") >= 2 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "NumberofLanes" END) > 0 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "NumberofLanes" END) > 0 THEN corr("NumberofLanes", "NumberofLanes") END AS r, regr_count("NumberofLanes", "NumberofLanes") AS n FROM t
UNION ALL
SELECT 'NumberofLanes' AS col_a, 'Temperature' AS col_b, CASE WHEN regr_count("NumberofLanes", "Temperature") >= 2 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "NumberofLanes" END) > 0 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "Temperature" END) > 0 THEN corr("NumberofLanes", "Temperature") END AS r, regr_count("NumberofLanes", "Temperature") AS n FROM t
UNION ALL
SELECT 'NumberofLanes' AS col_a, 'temp_capped' AS col_b, CASE WHEN regr_count("NumberofLanes", "temp_capped") >= 2 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "NumberofLanes" END) > 0 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "temp_capped" END) > 0 THEN corr("NumberofLanes", "temp_capped") END AS r, regr_count("NumberofLanes", "temp_capped") AS n FROM t
UNION ALL
SELECT 'NumberofLanes' AS col_a, 'geo_lat' AS col_b, CASE WHEN regr_count("NumberofLanes", "geo_lat") >= 2 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "NumberofLanes" END) > 0 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "geo_lat" END) > 0 THEN corr("NumberofLanes", "geo_lat") END AS r, regr_count("NumberofLanes", "geo_lat") AS n FROM t
UNION ALL
SELECT 'NumberofLanes' AS col_a, 'geo_lon' AS col_b, CASE WHEN regr_count("NumberofLanes", "geo_lon") >= 2 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "NumberofLanes" END) > 0 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "geo_lon" END) > 0 THEN corr("NumberofLanes", "geo_lon") END AS r, regr_count("NumberofLanes", "geo_lon") AS n FROM t
UNION ALL
SELECT 'NumberofLanes' AS col_a, 'large_vehicle_allowed' AS col_b, CASE WHEN regr_count("NumberofLanes", "large_vehicle_allowed") >= 2 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "NumberofLanes" END) > 0 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 THEN corr("NumberofLanes", "large_vehicle_allowed") END AS r, regr_count("NumberofLanes", "large_vehicle_allowed") AS n FROM t
UNION ALL
SELECT 'NumberofLanes' AS col_a, 'has_landmark' AS col_b, CASE WHEN regr_count("NumberofLanes", "has_landmark") >= 2 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "NumberofLanes" END) > 0 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "has_landmark" END) > 0 THEN corr("NumberofLanes", "has_landmark") END AS r, regr_count("NumberofLanes", "has_landmark") AS n FROM t
UNION ALL
SELECT 'NumberofLanes' AS col_a, 'is_peak_hour' AS col_b, CASE WHEN regr_count("NumberofLanes", "is_peak_hour") >= 2 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "NumberofLanes" END) > 0 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "is_peak_hour" END) > 0 THEN corr("NumberofLanes", "is_peak_hour") END AS r, regr_count("NumberofLanes", "is_peak_hour") AS n FROM t
UNION ALL
SELECT 'NumberofLanes' AS col_a, 'is_morning_peak' AS col_b, CASE WHEN regr_count("NumberofLanes", "is_morning_peak") >= 2 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "NumberofLanes" END) > 0 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "is_morning_peak" END) > 0 THEN corr("NumberofLanes", "is_morning_peak") END AS r, regr_count("NumberofLanes", "is_morning_peak") AS n FROM t
UNION ALL
SELECT 'NumberofLanes' AS col_a, 'is_evening_peak' AS col_b, CASE WHEN regr_count("NumberofLanes", "is_evening_peak") >= 2 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "NumberofLanes" END) > 0 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "is_evening_peak" END) > 0 THEN corr("NumberofLanes", "is_evening_peak") END AS r, regr_count("NumberofLanes", "is_evening_peak") AS n FROM t
UNION ALL
SELECT 'NumberofLanes' AS col_a, 'is_late_night' AS col_b, CASE WHEN regr_count("NumberofLanes", "is_late_night") >= 2 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "NumberofLanes" END) > 0 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "is_late_night" END) > 0 THEN corr("NumberofLanes", "is_late_night") END AS r, regr_count("NumberofLanes", "is_late_night") AS n FROM t
UNION ALL
SELECT 'NumberofLanes' AS col_a, 'lane_vehicle_interaction' AS col_b, CASE WHEN regr_count("NumberofLanes", "lane_vehicle_interaction") >= 2 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "NumberofLanes" END) > 0 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 THEN corr("NumberofLanes", "lane_vehicle_interaction") END AS r, regr_count("NumberofLanes", "lane_vehicle_interaction") AS n FROM t
UNION ALL
SELECT 'NumberofLanes' AS col_a, 'peak_lane_interaction' AS col_b, CASE WHEN regr_count("NumberofLanes", "peak_lane_interaction") >= 2 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "NumberofLanes" END) > 0 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "peak_lane_interaction" END) > 0 THEN corr("NumberofLanes", "peak_lane_interaction") END AS r, regr_count("NumberofLanes", "peak_lane_interaction") AS n FROM t
UNION ALL
SELECT 'Temperature' AS col_a, 'demand' AS col_b, CASE WHEN regr_count("Temperature", "demand") >= 2 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "Temperature" END) > 0 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "demand" END) > 0 THEN corr("Temperature", "demand") END AS r, regr_count("Temperature", "demand") AS n FROM t
UNION ALL
SELECT 'Temperature' AS col_a, 'day' AS col_b, CASE WHEN regr_count("Temperature", "day") >= 2 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "Temperature" END) > 0 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "day" END) > 0 THEN corr("Temperature", "day") END AS r, regr_count("Temperature", "day") AS n FROM t
UNION ALL
SELECT 'Temperature' AS col_a, 'hour' AS col_b, CASE WHEN regr_count("Temperature", "hour") >= 2 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "Temperature" END) > 0 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "hour" END) > 0 THEN corr("Temperature", "hour") END AS r, regr_count("Temperature", "hour") AS n FROM t
UNION ALL
SELECT 'Temperature' AS col_a, 'minute' AS col_b, CASE WHEN regr_count("Temperature", "minute") >= 2 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "Temperature" END) > 0 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "minute" END) > 0 THEN corr("Temperature", "minute") END AS r, regr_count("Temperature", "minute") AS n FROM t
UNION ALL
SELECT 'Temperature' AS col_a, 'time_index' AS col_b, CASE WHEN regr_count("Temperature", "time_index") >= 2 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "Temperature" END) > 0 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "time_index" END) > 0 THEN corr("Temperature", "time_index") END AS r, regr_count("Temperature", "time_index") AS n FROM t
UNION ALL
SELECT 'Temperature' AS col_a, 'total_minutes' AS col_b, CASE WHEN regr_count("Temperature", "total_minutes") >= 2 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "Temperature" END) > 0 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "total_minutes" END) > 0 THEN corr("Temperature", "total_minutes") END AS r, regr_count("Temperature", "total_minutes") AS n FROM t
UNION ALL
SELECT 'Temperature' AS col_a, 'NumberofLanes' AS col_b, CASE WHEN regr_count("Temperature", "NumberofLanes") >= 2 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "Temperature" END) > 0 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "NumberofLanes" END) > 0 THEN corr("Temperature", "NumberofLanes") END AS r, regr_count("Temperature", "NumberofLanes") AS n FROM t
UNION ALL
SELECT 'Temperature' AS col_a, 'Temperature' AS col_b, CASE WHEN regr_count("Temperature", "Temperature") >= 2 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "Temperature" END) > 0 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "Temperature" END) > 0 THEN corr("Temperature", "Temperature") END AS r, regr_count("Temperature", "Temperature") AS n FROM t
UNION ALL
SELECT 'Temperature' AS col_a, 'temp_capped' AS col_b, CASE WHEN regr_count("Temperature", "temp_capped") >= 2 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "Temperature" END) > 0 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "temp_capped" END) > 0 THEN corr("Temperature", "temp_capped") END AS r, regr_count("Temperature", "temp_capped") AS n FROM t
UNION ALL
SELECT 'Temperature' AS col_a, 'geo_lat' AS col_b, CASE WHEN regr_count("Temperature", "geo_lat") >= 2 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "Temperature" END) > 0 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "geo_lat" END) > 0 THEN corr("Temperature", "geo_lat") END AS r, regr_count("Temperature", "geo_lat") AS n FROM t
UNION ALL
SELECT 'Temperature' AS col_a, 'geo_lon' AS col_b, CASE WHEN regr_count("Temperature", "geo_lon") >= 2 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "Temperature" END) > 0 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "geo_lon" END) > 0 THEN corr("Temperature", "geo_lon") END AS r, regr_count("Temperature", "geo_lon") AS n FROM t
UNION ALL
SELECT 'Temperature' AS col_a, 'large_vehicle_allowed' AS col_b, CASE WHEN regr_count("Temperature", "large_vehicle_allowed") >= 2 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "Temperature" END) > 0 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 THEN corr("Temperature", "large_vehicle_allowed") END AS r, regr_count("Temperature", "large_vehicle_allowed") AS n FROM t
UNION ALL
SELECT 'Temperature' AS col_a, 'has_landmark' AS col_b, CASE WHEN regr_count("Temperature", "has_landmark") >= 2 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "Temperature" END) > 0 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "has_landmark" END) > 0 THEN corr("Temperature", "has_landmark") END AS r, regr_count("Temperature", "has_landmark") AS n FROM t
UNION ALL
SELECT 'Temperature' AS col_a, 'is_peak_hour' AS col_b, CASE WHEN regr_count("Temperature", "is_peak_hour") >= 2 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "Temperature" END) > 0 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "is_peak_hour" END) > 0 THEN corr("Temperature", "is_peak_hour") END AS r, regr_count("Temperature", "is_peak_hour") AS n FROM t
UNION ALL
SELECT 'Temperature' AS col_a, 'is_morning_peak' AS col_b, CASE WHEN regr_count("Temperature", "is_morning_peak") >= 2 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "Temperature" END) > 0 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "is_morning_peak" END) > 0 THEN corr("Temperature", "is_morning_peak") END AS r, regr_count("Temperature", "is_morning_peak") AS n FROM t
UNION ALL
SELECT 'Temperature' AS col_a, 'is_evening_peak' AS col_b, CASE WHEN regr_count("Temperature", "is_evening_peak") >= 2 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "Temperature" END) > 0 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "is_evening_peak" END) > 0 THEN corr("Temperature", "is_evening_peak") END AS r, regr_count("Temperature", "is_evening_peak") AS n FROM t
UNION ALL
SELECT 'Temperature' AS col_a, 'is_late_night' AS col_b, CASE WHEN regr_count("Temperature", "is_late_night") >= 2 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "Temperature" END) > 0 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "is_late_night" END) > 0 THEN corr("Temperature", "is_late_night") END AS r, regr_count("Temperature", "is_late_night") AS n FROM t
UNION ALL
SELECT 'Temperature' AS col_a, 'lane_vehicle_interaction' AS col_b, CASE WHEN regr_count("Temperature", "lane_vehicle_interaction") >= 2 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "Temperature" END) > 0 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 THEN corr("Temperature", "lane_vehicle_interaction") END AS r, regr_count("Temperature", "lane_vehicle_interaction") AS n FROM t
UNION ALL
SELECT 'Temperature' AS col_a, 'peak_lane_interaction' AS col_b, CASE WHEN regr_count("Temperature", "peak_lane_interaction") >= 2 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "Temperature" END) > 0 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "peak_lane_interaction" END) > 0 THEN corr("Temperature", "peak_lane_interaction") END AS r, regr_count("Temperature", "peak_lane_interaction") AS n FROM t
UNION ALL
SELECT 'temp_capped' AS col_a, 'demand' AS col_b, CASE WHEN regr_count("temp_capped", "demand") >= 2 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "temp_capped" END) > 0 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "demand" END) > 0 THEN corr("temp_capped", "demand") END AS r, regr_count("temp_capped", "demand") AS n FROM t
UNION ALL
SELECT 'temp_capped' AS col_a, 'day' AS col_b, CASE WHEN regr_count("temp_capped", "day") >= 2 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "temp_capped" END) > 0 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "day" END) > 0 THEN corr("temp_capped", "day") END AS r, regr_count("temp_capped", "day") AS n FROM t
UNION ALL
SELECT 'temp_capped' AS col_a, 'hour' AS col_b, CASE WHEN regr_count("temp_capped", "hour") >= 2 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "temp_capped" END) > 0 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "hour" END) > 0 THEN corr("temp_capped", "hour") END AS r, regr_count("temp_capped", "hour") AS n FROM t
UNION ALL
SELECT 'temp_capped' AS col_a, 'minute' AS col_b, CASE WHEN regr_count("temp_capped", "minute") >= 2 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "temp_capped" END) > 0 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "minute" END) > 0 THEN corr("temp_capped", "minute") END AS r, regr_count("temp_capped", "minute") AS n FROM t
UNION ALL
SELECT 'temp_capped' AS col_a, 'time_index' AS col_b, CASE WHEN regr_count("temp_capped", "time_index") >= 2 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "temp_capped" END) > 0 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "time_index" END) > 0 THEN corr("temp_capped", "time_index") END AS r, regr_count("temp_capped", "time_index") AS n FROM t
UNION ALL
SELECT 'temp_capped' AS col_a, 'total_minutes' AS col_b, CASE WHEN regr_count("temp_capped", "total_minutes") >= 2 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "temp_capped" END) > 0 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "total_minutes" END) > 0 THEN corr("temp_capped", "total_minutes") END AS r, regr_count("temp_capped", "total_minutes") AS n FROM t
UNION ALL
SELECT 'temp_capped' AS col_a, 'NumberofLanes' AS col_b, CASE WHEN regr_count("temp_capped", "NumberofLanes") >= 2 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "temp_capped" END) > 0 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "NumberofLanes" END) > 0 THEN corr("temp_capped", "NumberofLanes") END AS r, regr_count("temp_capped", "NumberofLanes") AS n FROM t
UNION ALL
SELECT 'temp_capped' AS col_a, 'Temperature' AS col_b, CASE WHEN regr_count("temp_capped", "Temperature") >= 2 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "temp_capped" END) > 0 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "Temperature" END) > 0 THEN corr("temp_capped", "Temperature") END AS r, regr_count("temp_capped", "Temperature") AS n FROM t
UNION ALL
SELECT 'temp_capped' AS col_a, 'temp_capped' AS col_b, CASE WHEN regr_count("temp_capped", "temp_capped") >= 2 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "temp_capped" END) > 0 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "temp_capped" END) > 0 THEN corr("temp_capped", "temp_capped") END AS r, regr_count("temp_capped", "temp_capped") AS n FROM t
UNION ALL
SELECT 'temp_capped' AS col_a, 'geo_lat' AS col_b, CASE WHEN regr_count("temp_capped", "geo_lat") >= 2 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "temp_capped" END) > 0 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "geo_lat" END) > 0 THEN corr("temp_capped", "geo_lat") END AS r, regr_count("temp_capped", "geo_lat") AS n FROM t
UNION ALL
SELECT 'temp_capped' AS col_a, 'geo_lon' AS col_b, CASE WHEN regr_count("temp_capped", "geo_lon") >= 2 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "temp_capped" END) > 0 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "geo_lon" END) > 0 THEN corr("temp_capped", "geo_lon") END AS r, regr_count("temp_capped", "geo_lon") AS n FROM t
UNION ALL
SELECT 'temp_capped' AS col_a, 'large_vehicle_allowed' AS col_b, CASE WHEN regr_count("temp_capped", "large_vehicle_allowed") >= 2 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "temp_capped" END) > 0 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 THEN corr("temp_capped", "large_vehicle_allowed") END AS r, regr_count("temp_capped", "large_vehicle_allowed") AS n FROM t
UNION ALL
SELECT 'temp_capped' AS col_a, 'has_landmark' AS col_b, CASE WHEN regr_count("temp_capped", "has_landmark") >= 2 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "temp_capped" END) > 0 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "has_landmark" END) > 0 THEN corr("temp_capped", "has_landmark") END AS r, regr_count("temp_capped", "has_landmark") AS n FROM t
UNION ALL
SELECT 'temp_capped' AS col_a, 'is_peak_hour' AS col_b, CASE WHEN regr_count("temp_capped", "is_peak_hour") >= 2 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "temp_capped" END) > 0 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "is_peak_hour" END) > 0 THEN corr("temp_capped", "is_peak_hour") END AS r, regr_count("temp_capped", "is_peak_hour") AS n FROM t
UNION ALL
SELECT 'temp_capped' AS col_a, 'is_morning_peak' AS col_b, CASE WHEN regr_count("temp_capped", "is_morning_peak") >= 2 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "temp_capped" END) > 0 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "is_morning_peak" END) > 0 THEN corr("temp_capped", "is_morning_peak") END AS r, regr_count("temp_capped", "is_morning_peak") AS n FROM t
UNION ALL
SELECT 'temp_capped' AS col_a, 'is_evening_peak' AS col_b, CASE WHEN regr_count("temp_capped", "is_evening_peak") >= 2 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "temp_capped" END) > 0 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "is_evening_peak" END) > 0 THEN corr("temp_capped", "is_evening_peak") END AS r, regr_count("temp_capped", "is_evening_peak") AS n FROM t
UNION ALL
SELECT 'temp_capped' AS col_a, 'is_late_night' AS col_b, CASE WHEN regr_count("temp_capped", "is_late_night") >= 2 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "temp_capped" END) > 0 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "is_late_night" END) > 0 THEN corr("temp_capped", "is_late_night") END AS r, regr_count("temp_capped", "is_late_night") AS n FROM t
UNION ALL
SELECT 'temp_capped' AS col_a, 'lane_vehicle_interaction' AS col_b, CASE WHEN regr_count("temp_capped", "lane_vehicle_interaction") >= 2 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "temp_capped" END) > 0 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 THEN corr("temp_capped", "lane_vehicle_interaction") END AS r, regr_count("temp_capped", "lane_vehicle_interaction") AS n FROM t
UNION ALL
SELECT 'temp_capped' AS col_a, 'peak_lane_interaction' AS col_b, CASE WHEN regr_count("temp_capped", "peak_lane_interaction") >= 2 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "temp_capped" END) > 0 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "peak_lane_interaction" END) > 0 THEN corr("temp_capped", "peak_lane_interaction") END AS r, regr_count("temp_capped", "peak_lane_interaction") AS n FROM t
UNION ALL
SELECT 'geo_lat' AS col_a, 'demand' AS col_b, CASE WHEN regr_count("geo_lat", "demand") >= 2 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "geo_lat" END) > 0 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "demand" END) > 0 THEN corr("geo_lat", "demand") END AS r, regr_count("geo_lat", "demand") AS n FROM t
UNION ALL
SELECT 'geo_lat' AS col_a, 'day' AS col_b, CASE WHEN regr_count("geo_lat", "day") >= 2 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "geo_lat" END) > 0 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "day" END) > 0 THEN corr("geo_lat", "day") END AS r, regr_count("geo_lat", "day") AS n FROM t
UNION ALL
SELECT 'geo_lat' AS col_a, 'hour' AS col_b, CASE WHEN regr_count("geo_lat", "hour") >= 2 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "geo_lat" END) > 0 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "hour" END) > 0 THEN corr("geo_lat", "hour") END AS r, regr_count("geo_lat", "hour") AS n FROM t
UNION ALL
SELECT 'geo_lat' AS col_a, 'minute' AS col_b, CASE WHEN regr_count("geo_lat", "minute") >= 2 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "geo_lat" END) > 0 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "minute" END) > 0 THEN corr("geo_lat", "minute") END AS r, regr_count("geo_lat", "minute") AS n FROM t
UNION ALL
SELECT 'geo_lat' AS col_a, 'time_index' AS col_b, CASE WHEN regr_count("geo_lat", "time_index") >= 2 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "geo_lat" END) > 0 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "time_index" END) > 0 THEN corr("geo_lat", "time_index") END AS r, regr_count("geo_lat", "time_index") AS n FROM t
UNION ALL
SELECT 'geo_lat' AS col_a, 'total_minutes' AS col_b, CASE WHEN regr_count("geo_lat", "total_minutes") >= 2 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "geo_lat" END) > 0 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "total_minutes" END) > 0 THEN corr("geo_lat", "total_minutes") END AS r, regr_count("geo_lat", "total_minutes") AS n FROM t
UNION ALL
SELECT 'geo_lat' AS col_a, 'NumberofLanes' AS col_b, CASE WHEN regr_count("geo_lat", "NumberofLanes") >= 2 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "geo_lat" END) > 0 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "NumberofLanes" END) > 0 THEN corr("geo_lat", "NumberofLanes") END AS r, regr_count("geo_lat", "NumberofLanes") AS n FROM t
UNION ALL
SELECT 'geo_lat' AS col_a, 'Temperature' AS col_b, CASE WHEN regr_count("geo_lat", "Temperature") >= 2 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "geo_lat" END) > 0 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "Temperature" END) > 0 THEN corr("geo_lat", "Temperature") END AS r, regr_count("geo_lat", "Temperature") AS n FROM t
UNION ALL
SELECT 'geo_lat' AS col_a, 'temp_capped' AS col_b, CASE WHEN regr_count("geo_lat", "temp_capped") >= 2 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "geo_lat" END) > 0 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "temp_capped" END) > 0 THEN corr("geo_lat", "temp_capped") END AS r, regr_count("geo_lat", "temp_capped") AS n FROM t
UNION ALL
SELECT 'geo_lat' AS col_a, 'geo_lat' AS col_b, CASE WHEN regr_count("geo_lat", "geo_lat") >= 2 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "geo_lat" END) > 0 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "geo_lat" END) > 0 THEN corr("geo_lat", "geo_lat") END AS r, regr_count("geo_lat", "geo_lat") AS n FROM t
UNION ALL
SELECT 'geo_lat' AS col_a, 'geo_lon' AS col_b, CASE WHEN regr_count("geo_lat", "geo_lon") >= 2 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "geo_lat" END) > 0 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "geo_lon" END) > 0 THEN corr("geo_lat", "geo_lon") END AS r, regr_count("geo_lat", "geo_lon") AS n FROM t
UNION ALL
SELECT 'geo_lat' AS col_a, 'large_vehicle_allowed' AS col_b, CASE WHEN regr_count("geo_lat", "large_vehicle_allowed") >= 2 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "geo_lat" END) > 0 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 THEN corr("geo_lat", "large_vehicle_allowed") END AS r, regr_count("geo_lat", "large_vehicle_allowed") AS n FROM t
UNION ALL
SELECT 'geo_lat' AS col_a, 'has_landmark' AS col_b, CASE WHEN regr_count("geo_lat", "has_landmark") >= 2 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "geo_lat" END) > 0 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "has_landmark" END) > 0 THEN corr("geo_lat", "has_landmark") END AS r, regr_count("geo_lat", "has_landmark") AS n FROM t
UNION ALL
SELECT 'geo_lat' AS col_a, 'is_peak_hour' AS col_b, CASE WHEN regr_count("geo_lat", "is_peak_hour") >= 2 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "geo_lat" END) > 0 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "is_peak_hour" END) > 0 THEN corr("geo_lat", "is_peak_hour") END AS r, regr_count("geo_lat", "is_peak_hour") AS n FROM t
UNION ALL
SELECT 'geo_lat' AS col_a, 'is_morning_peak' AS col_b, CASE WHEN regr_count("geo_lat", "is_morning_peak") >= 2 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "geo_lat" END) > 0 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "is_morning_peak" END) > 0 THEN corr("geo_lat", "is_morning_peak") END AS r, regr_count("geo_lat", "is_morning_peak") AS n FROM t
UNION ALL
SELECT 'geo_lat' AS col_a, 'is_evening_peak' AS col_b, CASE WHEN regr_count("geo_lat", "is_evening_peak") >= 2 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "geo_lat" END) > 0 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "is_evening_peak" END) > 0 THEN corr("geo_lat", "is_evening_peak") END AS r, regr_count("geo_lat", "is_evening_peak") AS n FROM t
UNION ALL
SELECT 'geo_lat' AS col_a, 'is_late_night' AS col_b, CASE WHEN regr_count("geo_lat", "is_late_night") >= 2 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "geo_lat" END) > 0 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "is_late_night" END) > 0 THEN corr("geo_lat", "is_late_night") END AS r, regr_count("geo_lat", "is_late_night") AS n FROM t
UNION ALL
SELECT 'geo_lat' AS col_a, 'lane_vehicle_interaction' AS col_b, CASE WHEN regr_count("geo_lat", "lane_vehicle_interaction") >= 2 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "geo_lat" END) > 0 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 THEN corr("geo_lat", "lane_vehicle_interaction") END AS r, regr_count("geo_lat", "lane_vehicle_interaction") AS n FROM t
UNION ALL
SELECT 'geo_lat' AS col_a, 'peak_lane_interaction' AS col_b, CASE WHEN regr_count("geo_lat", "peak_lane_interaction") >= 2 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "geo_lat" END) > 0 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "peak_lane_interaction" END) > 0 THEN corr("geo_lat", "peak_lane_interaction") END AS r, regr_count("geo_lat", "peak_lane_interaction") AS n FROM t
UNION ALL
SELECT 'geo_lon' AS col_a, 'demand' AS col_b, CASE WHEN regr_count("geo_lon", "demand") >= 2 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "geo_lon" END) > 0 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "demand" END) > 0 THEN corr("geo_lon", "demand") END AS r, regr_count("geo_lon", "demand") AS n FROM t
UNION ALL
SELECT 'geo_lon' AS col_a, 'day' AS col_b, CASE WHEN regr_count("geo_lon", "day") >= 2 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "geo_lon" END) > 0 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "day" END) > 0 THEN corr("geo_lon", "day") END AS r, regr_count("geo_lon", "day") AS n FROM t
UNION ALL
SELECT 'geo_lon' AS col_a, 'hour' AS col_b, CASE WHEN regr_count("geo_lon", "hour") >= 2 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "geo_lon" END) > 0 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "hour" END) > 0 THEN corr("geo_lon", "hour") END AS r, regr_count("geo_lon", "hour") AS n FROM t
UNION ALL
SELECT 'geo_lon' AS col_a, 'minute' AS col_b, CASE WHEN regr_count("geo_lon", "minute") >= 2 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "geo_lon" END) > 0 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "minute" END) > 0 THEN corr("geo_lon", "minute") END AS r, regr_count("geo_lon", "minute") AS n FROM t
UNION ALL
SELECT 'geo_lon' AS col_a, 'time_index' AS col_b, CASE WHEN regr_count("geo_lon", "time_index") >= 2 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "geo_lon" END) > 0 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "time_index" END) > 0 THEN corr("geo_lon", "time_index") END AS r, regr_count("geo_lon", "time_index") AS n FROM t
UNION ALL
SELECT 'geo_lon' AS col_a, 'total_minutes' AS col_b, CASE WHEN regr_count("geo_lon", "total_minutes") >= 2 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "geo_lon" END) > 0 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "total_minutes" END) > 0 THEN corr("geo_lon", "total_minutes") END AS r, regr_count("geo_lon", "total_minutes") AS n FROM t
UNION ALL
SELECT 'geo_lon' AS col_a, 'NumberofLanes' AS col_b, CASE WHEN regr_count("geo_lon", "NumberofLanes") >= 2 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "geo_lon" END) > 0 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "NumberofLanes" END) > 0 THEN corr("geo_lon", "NumberofLanes") END AS r, regr_count("geo_lon", "NumberofLanes") AS n FROM t
UNION ALL
SELECT 'geo_lon' AS col_a, 'Temperature' AS col_b, CASE WHEN regr_count("geo_lon", "Temperature") >= 2 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "geo_lon" END) > 0 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "Temperature" END) > 0 THEN corr("geo_lon", "Temperature") END AS r, regr_count("geo_lon", "Temperature") AS n FROM t
UNION ALL
SELECT 'geo_lon' AS col_a, 'temp_capped' AS col_b, CASE WHEN regr_count("geo_lon", "temp_capped") >= 2 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "geo_lon" END) > 0 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "temp_capped" END) > 0 THEN corr("geo_lon", "temp_capped") END AS r, regr_count("geo_lon", "temp_capped") AS n FROM t
UNION ALL
SELECT 'geo_lon' AS col_a, 'geo_lat' AS col_b, CASE WHEN regr_count("geo_lon", "geo_lat") >= 2 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "geo_lon" END) > 0 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "geo_lat" END) > 0 THEN corr("geo_lon", "geo_lat") END AS r, regr_count("geo_lon", "geo_lat") AS n FROM t
UNION ALL
SELECT 'geo_lon' AS col_a, 'geo_lon' AS col_b, CASE WHEN regr_count("geo_lon", "geo_lon") >= 2 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "geo_lon" END) > 0 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "geo_lon" END) > 0 THEN corr("geo_lon", "geo_lon") END AS r, regr_count("geo_lon", "geo_lon") AS n FROM t
UNION ALL
SELECT 'geo_lon' AS col_a, 'large_vehicle_allowed' AS col_b, CASE WHEN regr_count("geo_lon", "large_vehicle_allowed") >= 2 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "geo_lon" END) > 0 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 THEN corr("geo_lon", "large_vehicle_allowed") END AS r, regr_count("geo_lon", "large_vehicle_allowed") AS n FROM t
UNION ALL
SELECT 'geo_lon' AS col_a, 'has_landmark' AS col_b, CASE WHEN regr_count("geo_lon", "has_landmark") >= 2 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "geo_lon" END) > 0 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "has_landmark" END) > 0 THEN corr("geo_lon", "has_landmark") END AS r, regr_count("geo_lon", "has_landmark") AS n FROM t
UNION ALL
SELECT 'geo_lon' AS col_a, 'is_peak_hour' AS col_b, CASE WHEN regr_count("geo_lon", "is_peak_hour") >= 2 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "geo_lon" END) > 0 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "is_peak_hour" END) > 0 THEN corr("geo_lon", "is_peak_hour") END AS r, regr_count("geo_lon", "is_peak_hour") AS n FROM t
UNION ALL
SELECT 'geo_lon' AS col_a, 'is_morning_peak' AS col_b, CASE WHEN regr_count("geo_lon", "is_morning_peak") >= 2 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "geo_lon" END) > 0 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "is_morning_peak" END) > 0 THEN corr("geo_lon", "is_morning_peak") END AS r, regr_count("geo_lon", "is_morning_peak") AS n FROM t
UNION ALL
SELECT 'geo_lon' AS col_a, 'is_evening_peak' AS col_b, CASE WHEN regr_count("geo_lon", "is_evening_peak") >= 2 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "geo_lon" END) > 0 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "is_evening_peak" END) > 0 THEN corr("geo_lon", "is_evening_peak") END AS r, regr_count("geo_lon", "is_evening_peak") AS n FROM t
UNION ALL
SELECT 'geo_lon' AS col_a, 'is_late_night' AS col_b, CASE WHEN regr_count("geo_lon", "is_late_night") >= 2 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "geo_lon" END) > 0 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "is_late_night" END) > 0 THEN corr("geo_lon", "is_late_night") END AS r, regr_count("geo_lon", "is_late_night") AS n FROM t
UNION ALL
SELECT 'geo_lon' AS col_a, 'lane_vehicle_interaction' AS col_b, CASE WHEN regr_count("geo_lon", "lane_vehicle_interaction") >= 2 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "geo_lon" END) > 0 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 THEN corr("geo_lon", "lane_vehicle_interaction") END AS r, regr_count("geo_lon", "lane_vehicle_interaction") AS n FROM t
UNION ALL
SELECT 'geo_lon' AS col_a, 'peak_lane_interaction' AS col_b, CASE WHEN regr_count("geo_lon", "peak_lane_interaction") >= 2 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "geo_lon" END) > 0 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "peak_lane_interaction" END) > 0 THEN corr("geo_lon", "peak_lane_interaction") END AS r, regr_count("geo_lon", "peak_lane_interaction") AS n FROM t
UNION ALL
SELECT 'large_vehicle_allowed' AS col_a, 'demand' AS col_b, CASE WHEN regr_count("large_vehicle_allowed", "demand") >= 2 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "demand" END) > 0 THEN corr("large_vehicle_allowed", "demand") END AS r, regr_count("large_vehicle_allowed", "demand") AS n FROM t
UNION ALL
SELECT 'large_vehicle_allowed' AS col_a, 'day' AS col_b, CASE WHEN regr_count("large_vehicle_allowed", "day") >= 2 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "day" END) > 0 THEN corr("large_vehicle_allowed", "day") END AS r, regr_count("large_vehicle_allowed", "day") AS n FROM t
UNION ALL
SELECT 'large_vehicle_allowed' AS col_a, 'hour' AS col_b, CASE WHEN regr_count("large_vehicle_allowed", "hour") >= 2 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "hour" END) > 0 THEN corr("large_vehicle_allowed", "hour") END AS r, regr_count("large_vehicle_allowed", "hour") AS n FROM t
UNION ALL
SELECT 'large_vehicle_allowed' AS col_a, 'minute' AS col_b, CASE WHEN regr_count("large_vehicle_allowed", "minute") >= 2 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "minute" END) > 0 THEN corr("large_vehicle_allowed", "minute") END AS r, regr_count("large_vehicle_allowed", "minute") AS n FROM t
UNION ALL
SELECT 'large_vehicle_allowed' AS col_a, 'time_index' AS col_b, CASE WHEN regr_count("large_vehicle_allowed", "time_index") >= 2 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "time_index" END) > 0 THEN corr("large_vehicle_allowed", "time_index") END AS r, regr_count("large_vehicle_allowed", "time_index") AS n FROM t
UNION ALL
SELECT 'large_vehicle_allowed' AS col_a, 'total_minutes' AS col_b, CASE WHEN regr_count("large_vehicle_allowed", "total_minutes") >= 2 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "total_minutes" END) > 0 THEN corr("large_vehicle_allowed", "total_minutes") END AS r, regr_count("large_vehicle_allowed", "total_minutes") AS n FROM t
UNION ALL
SELECT 'large_vehicle_allowed' AS col_a, 'NumberofLanes' AS col_b, CASE WHEN regr_count("large_vehicle_allowed", "NumberofLanes") >= 2 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "NumberofLanes" END) > 0 THEN corr("large_vehicle_allowed", "NumberofLanes") END AS r, regr_count("large_vehicle_allowed", "NumberofLanes") AS n FROM t
UNION ALL
SELECT 'large_vehicle_allowed' AS col_a, 'Temperature' AS col_b, CASE WHEN regr_count("large_vehicle_allowed", "Temperature") >= 2 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "Temperature" END) > 0 THEN corr("large_vehicle_allowed", "Temperature") END AS r, regr_count("large_vehicle_allowed", "Temperature") AS n FROM t
UNION ALL
SELECT 'large_vehicle_allowed' AS col_a, 'temp_capped' AS col_b, CASE WHEN regr_count("large_vehicle_allowed", "temp_capped") >= 2 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "temp_capped" END) > 0 THEN corr("large_vehicle_allowed", "temp_capped") END AS r, regr_count("large_vehicle_allowed", "temp_capped") AS n FROM t
UNION ALL
SELECT 'large_vehicle_allowed' AS col_a, 'geo_lat' AS col_b, CASE WHEN regr_count("large_vehicle_allowed", "geo_lat") >= 2 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "geo_lat" END) > 0 THEN corr("large_vehicle_allowed", "geo_lat") END AS r, regr_count("large_vehicle_allowed", "geo_lat") AS n FROM t
UNION ALL
SELECT 'large_vehicle_allowed' AS col_a, 'geo_lon' AS col_b, CASE WHEN regr_count("large_vehicle_allowed", "geo_lon") >= 2 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "geo_lon" END) > 0 THEN corr("large_vehicle_allowed", "geo_lon") END AS r, regr_count("large_vehicle_allowed", "geo_lon") AS n FROM t
UNION ALL
SELECT 'large_vehicle_allowed' AS col_a, 'large_vehicle_allowed' AS col_b, CASE WHEN regr_count("large_vehicle_allowed", "large_vehicle_allowed") >= 2 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 THEN corr("large_vehicle_allowed", "large_vehicle_allowed") END AS r, regr_count("large_vehicle_allowed", "large_vehicle_allowed") AS n FROM t
UNION ALL
SELECT 'large_vehicle_allowed' AS col_a, 'has_landmark' AS col_b, CASE WHEN regr_count("large_vehicle_allowed", "has_landmark") >= 2 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "has_landmark" END) > 0 THEN corr("large_vehicle_allowed", "has_landmark") END AS r, regr_count("large_vehicle_allowed", "has_landmark") AS n FROM t
UNION ALL
SELECT 'large_vehicle_allowed' AS col_a, 'is_peak_hour' AS col_b, CASE WHEN regr_count("large_vehicle_allowed", "is_peak_hour") >= 2 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "is_peak_hour" END) > 0 THEN corr("large_vehicle_allowed", "is_peak_hour") END AS r, regr_count("large_vehicle_allowed", "is_peak_hour") AS n FROM t
UNION ALL
SELECT 'large_vehicle_allowed' AS col_a, 'is_morning_peak' AS col_b, CASE WHEN regr_count("large_vehicle_allowed", "is_morning_peak") >= 2 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "is_morning_peak" END) > 0 THEN corr("large_vehicle_allowed", "is_morning_peak") END AS r, regr_count("large_vehicle_allowed", "is_morning_peak") AS n FROM t
UNION ALL
SELECT 'large_vehicle_allowed' AS col_a, 'is_evening_peak' AS col_b, CASE WHEN regr_count("large_vehicle_allowed", "is_evening_peak") >= 2 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "is_evening_peak" END) > 0 THEN corr("large_vehicle_allowed", "is_evening_peak") END AS r, regr_count("large_vehicle_allowed", "is_evening_peak") AS n FROM t
UNION ALL
SELECT 'large_vehicle_allowed' AS col_a, 'is_late_night' AS col_b, CASE WHEN regr_count("large_vehicle_allowed", "is_late_night") >= 2 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "is_late_night" END) > 0 THEN corr("large_vehicle_allowed", "is_late_night") END AS r, regr_count("large_vehicle_allowed", "is_late_night") AS n FROM t
UNION ALL
SELECT 'large_vehicle_allowed' AS col_a, 'lane_vehicle_interaction' AS col_b, CASE WHEN regr_count("large_vehicle_allowed", "lane_vehicle_interaction") >= 2 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 THEN corr("large_vehicle_allowed", "lane_vehicle_interaction") END AS r, regr_count("large_vehicle_allowed", "lane_vehicle_interaction") AS n FROM t
UNION ALL
SELECT 'large_vehicle_allowed' AS col_a, 'peak_lane_interaction' AS col_b, CASE WHEN regr_count("large_vehicle_allowed", "peak_lane_interaction") >= 2 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "peak_lane_interaction" END) > 0 THEN corr("large_vehicle_allowed", "peak_lane_interaction") END AS r, regr_count("large_vehicle_allowed", "peak_lane_interaction") AS n FROM t
UNION ALL
SELECT 'has_landmark' AS col_a, 'demand' AS col_b, CASE WHEN regr_count("has_landmark", "demand") >= 2 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "has_landmark" END) > 0 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "demand" END) > 0 THEN corr("has_landmark", "demand") END AS r, regr_count("has_landmark", "demand") AS n FROM t
UNION ALL
SELECT 'has_landmark' AS col_a, 'day' AS col_b, CASE WHEN regr_count("has_landmark", "day") >= 2 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "has_landmark" END) > 0 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "day" END) > 0 THEN corr("has_landmark", "day") END AS r, regr_count("has_landmark", "day") AS n FROM t
UNION ALL
SELECT 'has_landmark' AS col_a, 'hour' AS col_b, CASE WHEN regr_count("has_landmark", "hour") >= 2 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "has_landmark" END) > 0 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "hour" END) > 0 THEN corr("has_landmark", "hour") END AS r, regr_count("has_landmark", "hour") AS n FROM t
UNION ALL
SELECT 'has_landmark' AS col_a, 'minute' AS col_b, CASE WHEN regr_count("has_landmark", "minute") >= 2 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "has_landmark" END) > 0 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "minute" END) > 0 THEN corr("has_landmark", "minute") END AS r, regr_count("has_landmark", "minute") AS n FROM t
UNION ALL
SELECT 'has_landmark' AS col_a, 'time_index' AS col_b, CASE WHEN regr_count("has_landmark", "time_index") >= 2 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "has_landmark" END) > 0 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "time_index" END) > 0 THEN corr("has_landmark", "time_index") END AS r, regr_count("has_landmark", "time_index") AS n FROM t
UNION ALL
SELECT 'has_landmark' AS col_a, 'total_minutes' AS col_b, CASE WHEN regr_count("has_landmark", "total_minutes") >= 2 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "has_landmark" END) > 0 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "total_minutes" END) > 0 THEN corr("has_landmark", "total_minutes") END AS r, regr_count("has_landmark", "total_minutes") AS n FROM t
UNION ALL
SELECT 'has_landmark' AS col_a, 'NumberofLanes' AS col_b, CASE WHEN regr_count("has_landmark", "NumberofLanes") >= 2 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "has_landmark" END) > 0 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "NumberofLanes" END) > 0 THEN corr("has_landmark", "NumberofLanes") END AS r, regr_count("has_landmark", "NumberofLanes") AS n FROM t
UNION ALL
SELECT 'has_landmark' AS col_a, 'Temperature' AS col_b, CASE WHEN regr_count("has_landmark", "Temperature") >= 2 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "has_landmark" END) > 0 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "Temperature" END) > 0 THEN corr("has_landmark", "Temperature") END AS r, regr_count("has_landmark", "Temperature") AS n FROM t
UNION ALL
SELECT 'has_landmark' AS col_a, 'temp_capped' AS col_b, CASE WHEN regr_count("has_landmark", "temp_capped") >= 2 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "has_landmark" END) > 0 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "temp_capped" END) > 0 THEN corr("has_landmark", "temp_capped") END AS r, regr_count("has_landmark", "temp_capped") AS n FROM t
UNION ALL
SELECT 'has_landmark' AS col_a, 'geo_lat' AS col_b, CASE WHEN regr_count("has_landmark", "geo_lat") >= 2 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "has_landmark" END) > 0 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "geo_lat" END) > 0 THEN corr("has_landmark", "geo_lat") END AS r, regr_count("has_landmark", "geo_lat") AS n FROM t
UNION ALL
SELECT 'has_landmark' AS col_a, 'geo_lon' AS col_b, CASE WHEN regr_count("has_landmark", "geo_lon") >= 2 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "has_landmark" END) > 0 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "geo_lon" END) > 0 THEN corr("has_landmark", "geo_lon") END AS r, regr_count("has_landmark", "geo_lon") AS n FROM t
UNION ALL
SELECT 'has_landmark' AS col_a, 'large_vehicle_allowed' AS col_b, CASE WHEN regr_count("has_landmark", "large_vehicle_allowed") >= 2 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "has_landmark" END) > 0 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 THEN corr("has_landmark", "large_vehicle_allowed") END AS r, regr_count("has_landmark", "large_vehicle_allowed") AS n FROM t
UNION ALL
SELECT 'has_landmark' AS col_a, 'has_landmark' AS col_b, CASE WHEN regr_count("has_landmark", "has_landmark") >= 2 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "has_landmark" END) > 0 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "has_landmark" END) > 0 THEN corr("has_landmark", "has_landmark") END AS r, regr_count("has_landmark", "has_landmark") AS n FROM t
UNION ALL
SELECT 'has_landmark' AS col_a, 'is_peak_hour' AS col_b, CASE WHEN regr_count("has_landmark", "is_peak_hour") >= 2 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "has_landmark" END) > 0 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "is_peak_hour" END) > 0 THEN corr("has_landmark", "is_peak_hour") END AS r, regr_count("has_landmark", "is_peak_hour") AS n FROM t
UNION ALL
SELECT 'has_landmark' AS col_a, 'is_morning_peak' AS col_b, CASE WHEN regr_count("has_landmark", "is_morning_peak") >= 2 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "has_landmark" END) > 0 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "is_morning_peak" END) > 0 THEN corr("has_landmark", "is_morning_peak") END AS r, regr_count("has_landmark", "is_morning_peak") AS n FROM t
UNION ALL
SELECT 'has_landmark' AS col_a, 'is_evening_peak' AS col_b, CASE WHEN regr_count("has_landmark", "is_evening_peak") >= 2 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "has_landmark" END) > 0 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "is_evening_peak" END) > 0 THEN corr("has_landmark", "is_evening_peak") END AS r, regr_count("has_landmark", "is_evening_peak") AS n FROM t
UNION ALL
SELECT 'has_landmark' AS col_a, 'is_late_night' AS col_b, CASE WHEN regr_count("has_landmark", "is_late_night") >= 2 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "has_landmark" END) > 0 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "is_late_night" END) > 0 THEN corr("has_landmark", "is_late_night") END AS r, regr_count("has_landmark", "is_late_night") AS n FROM t
UNION ALL
SELECT 'has_landmark' AS col_a, 'lane_vehicle_interaction' AS col_b, CASE WHEN regr_count("has_landmark", "lane_vehicle_interaction") >= 2 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "has_landmark" END) > 0 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 THEN corr("has_landmark", "lane_vehicle_interaction") END AS r, regr_count("has_landmark", "lane_vehicle_interaction") AS n FROM t
UNION ALL
SELECT 'has_landmark' AS col_a, 'peak_lane_interaction' AS col_b, CASE WHEN regr_count("has_landmark", "peak_lane_interaction") >= 2 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "has_landmark" END) > 0 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "peak_lane_interaction" END) > 0 THEN corr("has_landmark", "peak_lane_interaction") END AS r, regr_count("has_landmark", "peak_lane_interaction") AS n FROM t
UNION ALL
SELECT 'is_peak_hour' AS col_a, 'demand' AS col_b, CASE WHEN regr_count("is_peak_hour", "demand") >= 2 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "is_peak_hour" END) > 0 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "demand" END) > 0 THEN corr("is_peak_hour", "demand") END AS r, regr_count("is_peak_hour", "demand") AS n FROM t
UNION ALL
SELECT 'is_peak_hour' AS col_a, 'day' AS col_b, CASE WHEN regr_count("is_peak_hour", "day") >= 2 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "is_peak_hour" END) > 0 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "day" END) > 0 THEN corr("is_peak_hour", "day") END AS r, regr_count("is_peak_hour", "day") AS n FROM t
UNION ALL
SELECT 'is_peak_hour' AS col_a, 'hour' AS col_b, CASE WHEN regr_count("is_peak_hour", "hour") >= 2 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "is_peak_hour" END) > 0 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "hour" END) > 0 THEN corr("is_peak_hour", "hour") END AS r, regr_count("is_peak_hour", "hour") AS n FROM t
UNION ALL
SELECT 'is_peak_hour' AS col_a, 'minute' AS col_b, CASE WHEN regr_count("is_peak_hour", "minute") >= 2 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "is_peak_hour" END) > 0 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "minute" END) > 0 THEN corr("is_peak_hour", "minute") END AS r, regr_count("is_peak_hour", "minute") AS n FROM t
UNION ALL
SELECT 'is_peak_hour' AS col_a, 'time_index' AS col_b, CASE WHEN regr_count("is_peak_hour", "time_index") >= 2 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "is_peak_hour" END) > 0 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "time_index" END) > 0 THEN corr("is_peak_hour", "time_index") END AS r, regr_count("is_peak_hour", "time_index") AS n FROM t
UNION ALL
SELECT 'is_peak_hour' AS col_a, 'total_minutes' AS col_b, CASE WHEN regr_count("is_peak_hour", "total_minutes") >= 2 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "is_peak_hour" END) > 0 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "total_minutes" END) > 0 THEN corr("is_peak_hour", "total_minutes") END AS r, regr_count("is_peak_hour", "total_minutes") AS n FROM t
UNION ALL
SELECT 'is_peak_hour' AS col_a, 'NumberofLanes' AS col_b, CASE WHEN regr_count("is_peak_hour", "NumberofLanes") >= 2 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "is_peak_hour" END) > 0 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "NumberofLanes" END) > 0 THEN corr("is_peak_hour", "NumberofLanes") END AS r, regr_count("is_peak_hour", "NumberofLanes") AS n FROM t
UNION ALL
SELECT 'is_peak_hour' AS col_a, 'Temperature' AS col_b, CASE WHEN regr_count("is_peak_hour", "Temperature") >= 2 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "is_peak_hour" END) > 0 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "Temperature" END) > 0 THEN corr("is_peak_hour", "Temperature") END AS r, regr_count("is_peak_hour", "Temperature") AS n FROM t
UNION ALL
SELECT 'is_peak_hour' AS col_a, 'temp_capped' AS col_b, CASE WHEN regr_count("is_peak_hour", "temp_capped") >= 2 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "is_peak_hour" END) > 0 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "temp_capped" END) > 0 THEN corr("is_peak_hour", "temp_capped") END AS r, regr_count("is_peak_hour", "temp_capped") AS n FROM t
UNION ALL
SELECT 'is_peak_hour' AS col_a, 'geo_lat' AS col_b, CASE WHEN regr_count("is_peak_hour", "geo_lat") >= 2 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "is_peak_hour" END) > 0 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "geo_lat" END) > 0 THEN corr("is_peak_hour", "geo_lat") END AS r, regr_count("is_peak_hour", "geo_lat") AS n FROM t
UNION ALL
SELECT 'is_peak_hour' AS col_a, 'geo_lon' AS col_b, CASE WHEN regr_count("is_peak_hour", "geo_lon") >= 2 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "is_peak_hour" END) > 0 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "geo_lon" END) > 0 THEN corr("is_peak_hour", "geo_lon") END AS r, regr_count("is_peak_hour", "geo_lon") AS n FROM t
UNION ALL
SELECT 'is_peak_hour' AS col_a, 'large_vehicle_allowed' AS col_b, CASE WHEN regr_count("is_peak_hour", "large_vehicle_allowed") >= 2 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "is_peak_hour" END) > 0 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 THEN corr("is_peak_hour", "large_vehicle_allowed") END AS r, regr_count("is_peak_hour", "large_vehicle_allowed") AS n FROM t
UNION ALL
SELECT 'is_peak_hour' AS col_a, 'has_landmark' AS col_b, CASE WHEN regr_count("is_peak_hour", "has_landmark") >= 2 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "is_peak_hour" END) > 0 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "has_landmark" END) > 0 THEN corr("is_peak_hour", "has_landmark") END AS r, regr_count("is_peak_hour", "has_landmark") AS n FROM t
UNION ALL
SELECT 'is_peak_hour' AS col_a, 'is_peak_hour' AS col_b, CASE WHEN regr_count("is_peak_hour", "is_peak_hour") >= 2 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "is_peak_hour" END) > 0 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "is_peak_hour" END) > 0 THEN corr("is_peak_hour", "is_peak_hour") END AS r, regr_count("is_peak_hour", "is_peak_hour") AS n FROM t
UNION ALL
SELECT 'is_peak_hour' AS col_a, 'is_morning_peak' AS col_b, CASE WHEN regr_count("is_peak_hour", "is_morning_peak") >= 2 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "is_peak_hour" END) > 0 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "is_morning_peak" END) > 0 THEN corr("is_peak_hour", "is_morning_peak") END AS r, regr_count("is_peak_hour", "is_morning_peak") AS n FROM t
UNION ALL
SELECT 'is_peak_hour' AS col_a, 'is_evening_peak' AS col_b, CASE WHEN regr_count("is_peak_hour", "is_evening_peak") >= 2 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "is_peak_hour" END) > 0 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "is_evening_peak" END) > 0 THEN corr("is_peak_hour", "is_evening_peak") END AS r, regr_count("is_peak_hour", "is_evening_peak") AS n FROM t
UNION ALL
SELECT 'is_peak_hour' AS col_a, 'is_late_night' AS col_b, CASE WHEN regr_count("is_peak_hour", "is_late_night") >= 2 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "is_peak_hour" END) > 0 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "is_late_night" END) > 0 THEN corr("is_peak_hour", "is_late_night") END AS r, regr_count("is_peak_hour", "is_late_night") AS n FROM t
UNION ALL
SELECT 'is_peak_hour' AS col_a, 'lane_vehicle_interaction' AS col_b, CASE WHEN regr_count("is_peak_hour", "lane_vehicle_interaction") >= 2 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "is_peak_hour" END) > 0 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 THEN corr("is_peak_hour", "lane_vehicle_interaction") END AS r, regr_count("is_peak_hour", "lane_vehicle_interaction") AS n FROM t
UNION ALL
SELECT 'is_peak_hour' AS col_a, 'peak_lane_interaction' AS col_b, CASE WHEN regr_count("is_peak_hour", "peak_lane_interaction") >= 2 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "is_peak_hour" END) > 0 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "peak_lane_interaction" END) > 0 THEN corr("is_peak_hour", "peak_lane_interaction") END AS r, regr_count("is_peak_hour", "peak_lane_interaction") AS n FROM t
UNION ALL
SELECT 'is_morning_peak' AS col_a, 'demand' AS col_b, CASE WHEN regr_count("is_morning_peak", "demand") >= 2 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "is_morning_peak" END) > 0 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "demand" END) > 0 THEN corr("is_morning_peak", "demand") END AS r, regr_count("is_morning_peak", "demand") AS n FROM t
UNION ALL
SELECT 'is_morning_peak' AS col_a, 'day' AS col_b, CASE WHEN regr_count("is_morning_peak", "day") >= 2 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "is_morning_peak" END) > 0 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "day" END) > 0 THEN corr("is_morning_peak", "day") END AS r, regr_count("is_morning_peak", "day") AS n FROM t
UNION ALL
SELECT 'is_morning_peak' AS col_a, 'hour' AS col_b, CASE WHEN regr_count("is_morning_peak", "hour") >= 2 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "is_morning_peak" END) > 0 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "hour" END) > 0 THEN corr("is_morning_peak", "hour") END AS r, regr_count("is_morning_peak", "hour") AS n FROM t
UNION ALL
SELECT 'is_morning_peak' AS col_a, 'minute' AS col_b, CASE WHEN regr_count("is_morning_peak", "minute") >= 2 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "is_morning_peak" END) > 0 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "minute" END) > 0 THEN corr("is_morning_peak", "minute") END AS r, regr_count("is_morning_peak", "minute") AS n FROM t
UNION ALL
SELECT 'is_morning_peak' AS col_a, 'time_index' AS col_b, CASE WHEN regr_count("is_morning_peak", "time_index") >= 2 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "is_morning_peak" END) > 0 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "time_index" END) > 0 THEN corr("is_morning_peak", "time_index") END AS r, regr_count("is_morning_peak", "time_index") AS n FROM t
UNION ALL
SELECT 'is_morning_peak' AS col_a, 'total_minutes' AS col_b, CASE WHEN regr_count("is_morning_peak", "total_minutes") >= 2 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "is_morning_peak" END) > 0 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "total_minutes" END) > 0 THEN corr("is_morning_peak", "total_minutes") END AS r, regr_count("is_morning_peak", "total_minutes") AS n FROM t
UNION ALL
SELECT 'is_morning_peak' AS col_a, 'NumberofLanes' AS col_b, CASE WHEN regr_count("is_morning_peak", "NumberofLanes") >= 2 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "is_morning_peak" END) > 0 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "NumberofLanes" END) > 0 THEN corr("is_morning_peak", "NumberofLanes") END AS r, regr_count("is_morning_peak", "NumberofLanes") AS n FROM t
UNION ALL
SELECT 'is_morning_peak' AS col_a, 'Temperature' AS col_b, CASE WHEN regr_count("is_morning_peak", "Temperature") >= 2 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "is_morning_peak" END) > 0 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "Temperature" END) > 0 THEN corr("is_morning_peak", "Temperature") END AS r, regr_count("is_morning_peak", "Temperature") AS n FROM t
UNION ALL
SELECT 'is_morning_peak' AS col_a, 'temp_capped' AS col_b, CASE WHEN regr_count("is_morning_peak", "temp_capped") >= 2 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "is_morning_peak" END) > 0 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "temp_capped" END) > 0 THEN corr("is_morning_peak", "temp_capped") END AS r, regr_count("is_morning_peak", "temp_capped") AS n FROM t
UNION ALL
SELECT 'is_morning_peak' AS col_a, 'geo_lat' AS col_b, CASE WHEN regr_count("is_morning_peak", "geo_lat") >= 2 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "is_morning_peak" END) > 0 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "geo_lat" END) > 0 THEN corr("is_morning_peak", "geo_lat") END AS r, regr_count("is_morning_peak", "geo_lat") AS n FROM t
UNION ALL
SELECT 'is_morning_peak' AS col_a, 'geo_lon' AS col_b, CASE WHEN regr_count("is_morning_peak", "geo_lon") >= 2 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "is_morning_peak" END) > 0 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "geo_lon" END) > 0 THEN corr("is_morning_peak", "geo_lon") END AS r, regr_count("is_morning_peak", "geo_lon") AS n FROM t
UNION ALL
SELECT 'is_morning_peak' AS col_a, 'large_vehicle_allowed' AS col_b, CASE WHEN regr_count("is_morning_peak", "large_vehicle_allowed") >= 2 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "is_morning_peak" END) > 0 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 THEN corr("is_morning_peak", "large_vehicle_allowed") END AS r, regr_count("is_morning_peak", "large_vehicle_allowed") AS n FROM t
UNION ALL
SELECT 'is_morning_peak' AS col_a, 'has_landmark' AS col_b, CASE WHEN regr_count("is_morning_peak", "has_landmark") >= 2 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "is_morning_peak" END) > 0 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "has_landmark" END) > 0 THEN corr("is_morning_peak", "has_landmark") END AS r, regr_count("is_morning_peak", "has_landmark") AS n FROM t
UNION ALL
SELECT 'is_morning_peak' AS col_a, 'is_peak_hour' AS col_b, CASE WHEN regr_count("is_morning_peak", "is_peak_hour") >= 2 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "is_morning_peak" END) > 0 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "is_peak_hour" END) > 0 THEN corr("is_morning_peak", "is_peak_hour") END AS r, regr_count("is_morning_peak", "is_peak_hour") AS n FROM t
UNION ALL
SELECT 'is_morning_peak' AS col_a, 'is_morning_peak' AS col_b, CASE WHEN regr_count("is_morning_peak", "is_morning_peak") >= 2 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "is_morning_peak" END) > 0 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "is_morning_peak" END) > 0 THEN corr("is_morning_peak", "is_morning_peak") END AS r, regr_count("is_morning_peak", "is_morning_peak") AS n FROM t
UNION ALL
SELECT 'is_morning_peak' AS col_a, 'is_evening_peak' AS col_b, CASE WHEN regr_count("is_morning_peak", "is_evening_peak") >= 2 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "is_morning_peak" END) > 0 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "is_evening_peak" END) > 0 THEN corr("is_morning_peak", "is_evening_peak") END AS r, regr_count("is_morning_peak", "is_evening_peak") AS n FROM t
UNION ALL
SELECT 'is_morning_peak' AS col_a, 'is_late_night' AS col_b, CASE WHEN regr_count("is_morning_peak", "is_late_night") >= 2 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "is_morning_peak" END) > 0 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "is_late_night" END) > 0 THEN corr("is_morning_peak", "is_late_night") END AS r, regr_count("is_morning_peak", "is_late_night") AS n FROM t
UNION ALL
SELECT 'is_morning_peak' AS col_a, 'lane_vehicle_interaction' AS col_b, CASE WHEN regr_count("is_morning_peak", "lane_vehicle_interaction") >= 2 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "is_morning_peak" END) > 0 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 THEN corr("is_morning_peak", "lane_vehicle_interaction") END AS r, regr_count("is_morning_peak", "lane_vehicle_interaction") AS n FROM t
UNION ALL
SELECT 'is_morning_peak' AS col_a, 'peak_lane_interaction' AS col_b, CASE WHEN regr_count("is_morning_peak", "peak_lane_interaction") >= 2 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "is_morning_peak" END) > 0 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "peak_lane_interaction" END) > 0 THEN corr("is_morning_peak", "peak_lane_interaction") END AS r, regr_count("is_morning_peak", "peak_lane_interaction") AS n FROM t
UNION ALL
SELECT 'is_evening_peak' AS col_a, 'demand' AS col_b, CASE WHEN regr_count("is_evening_peak", "demand") >= 2 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "is_evening_peak" END) > 0 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "demand" END) > 0 THEN corr("is_evening_peak", "demand") END AS r, regr_count("is_evening_peak", "demand") AS n FROM t
UNION ALL
SELECT 'is_evening_peak' AS col_a, 'day' AS col_b, CASE WHEN regr_count("is_evening_peak", "day") >= 2 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "is_evening_peak" END) > 0 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "day" END) > 0 THEN corr("is_evening_peak", "day") END AS r, regr_count("is_evening_peak", "day") AS n FROM t
UNION ALL
SELECT 'is_evening_peak' AS col_a, 'hour' AS col_b, CASE WHEN regr_count("is_evening_peak", "hour") >= 2 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "is_evening_peak" END) > 0 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "hour" END) > 0 THEN corr("is_evening_peak", "hour") END AS r, regr_count("is_evening_peak", "hour") AS n FROM t
UNION ALL
SELECT 'is_evening_peak' AS col_a, 'minute' AS col_b, CASE WHEN regr_count("is_evening_peak", "minute") >= 2 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "is_evening_peak" END) > 0 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "minute" END) > 0 THEN corr("is_evening_peak", "minute") END AS r, regr_count("is_evening_peak", "minute") AS n FROM t
UNION ALL
SELECT 'is_evening_peak' AS col_a, 'time_index' AS col_b, CASE WHEN regr_count("is_evening_peak", "time_index") >= 2 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "is_evening_peak" END) > 0 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "time_index" END) > 0 THEN corr("is_evening_peak", "time_index") END AS r, regr_count("is_evening_peak", "time_index") AS n FROM t
UNION ALL
SELECT 'is_evening_peak' AS col_a, 'total_minutes' AS col_b, CASE WHEN regr_count("is_evening_peak", "total_minutes") >= 2 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "is_evening_peak" END) > 0 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "total_minutes" END) > 0 THEN corr("is_evening_peak", "total_minutes") END AS r, regr_count("is_evening_peak", "total_minutes") AS n FROM t
UNION ALL
SELECT 'is_evening_peak' AS col_a, 'NumberofLanes' AS col_b, CASE WHEN regr_count("is_evening_peak", "NumberofLanes") >= 2 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "is_evening_peak" END) > 0 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "NumberofLanes" END) > 0 THEN corr("is_evening_peak", "NumberofLanes") END AS r, regr_count("is_evening_peak", "NumberofLanes") AS n FROM t
UNION ALL
SELECT 'is_evening_peak' AS col_a, 'Temperature' AS col_b, CASE WHEN regr_count("is_evening_peak", "Temperature") >= 2 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "is_evening_peak" END) > 0 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "Temperature" END) > 0 THEN corr("is_evening_peak", "Temperature") END AS r, regr_count("is_evening_peak", "Temperature") AS n FROM t
UNION ALL
SELECT 'is_evening_peak' AS col_a, 'temp_capped' AS col_b, CASE WHEN regr_count("is_evening_peak", "temp_capped") >= 2 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "is_evening_peak" END) > 0 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "temp_capped" END) > 0 THEN corr("is_evening_peak", "temp_capped") END AS r, regr_count("is_evening_peak", "temp_capped") AS n FROM t
UNION ALL
SELECT 'is_evening_peak' AS col_a, 'geo_lat' AS col_b, CASE WHEN regr_count("is_evening_peak", "geo_lat") >= 2 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "is_evening_peak" END) > 0 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "geo_lat" END) > 0 THEN corr("is_evening_peak", "geo_lat") END AS r, regr_count("is_evening_peak", "geo_lat") AS n FROM t
UNION ALL
SELECT 'is_evening_peak' AS col_a, 'geo_lon' AS col_b, CASE WHEN regr_count("is_evening_peak", "geo_lon") >= 2 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "is_evening_peak" END) > 0 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "geo_lon" END) > 0 THEN corr("is_evening_peak", "geo_lon") END AS r, regr_count("is_evening_peak", "geo_lon") AS n FROM t
UNION ALL
SELECT 'is_evening_peak' AS col_a, 'large_vehicle_allowed' AS col_b, CASE WHEN regr_count("is_evening_peak", "large_vehicle_allowed") >= 2 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "is_evening_peak" END) > 0 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 THEN corr("is_evening_peak", "large_vehicle_allowed") END AS r, regr_count("is_evening_peak", "large_vehicle_allowed") AS n FROM t
UNION ALL
SELECT 'is_evening_peak' AS col_a, 'has_landmark' AS col_b, CASE WHEN regr_count("is_evening_peak", "has_landmark") >= 2 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "is_evening_peak" END) > 0 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "has_landmark" END) > 0 THEN corr("is_evening_peak", "has_landmark") END AS r, regr_count("is_evening_peak", "has_landmark") AS n FROM t
UNION ALL
SELECT 'is_evening_peak' AS col_a, 'is_peak_hour' AS col_b, CASE WHEN regr_count("is_evening_peak", "is_peak_hour") >= 2 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "is_evening_peak" END) > 0 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "is_peak_hour" END) > 0 THEN corr("is_evening_peak", "is_peak_hour") END AS r, regr_count("is_evening_peak", "is_peak_hour") AS n FROM t
UNION ALL
SELECT 'is_evening_peak' AS col_a, 'is_morning_peak' AS col_b, CASE WHEN regr_count("is_evening_peak", "is_morning_peak") >= 2 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "is_evening_peak" END) > 0 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "is_morning_peak" END) > 0 THEN corr("is_evening_peak", "is_morning_peak") END AS r, regr_count("is_evening_peak", "is_morning_peak") AS n FROM t
UNION ALL
SELECT 'is_evening_peak' AS col_a, 'is_evening_peak' AS col_b, CASE WHEN regr_count("is_evening_peak", "is_evening_peak") >= 2 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "is_evening_peak" END) > 0 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "is_evening_peak" END) > 0 THEN corr("is_evening_peak", "is_evening_peak") END AS r, regr_count("is_evening_peak", "is_evening_peak") AS n FROM t
UNION ALL
SELECT 'is_evening_peak' AS col_a, 'is_late_night' AS col_b, CASE WHEN regr_count("is_evening_peak", "is_late_night") >= 2 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "is_evening_peak" END) > 0 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "is_late_night" END) > 0 THEN corr("is_evening_peak", "is_late_night") END AS r, regr_count("is_evening_peak", "is_late_night") AS n FROM t
UNION ALL
SELECT 'is_evening_peak' AS col_a, 'lane_vehicle_interaction' AS col_b, CASE WHEN regr_count("is_evening_peak", "lane_vehicle_interaction") >= 2 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "is_evening_peak" END) > 0 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 THEN corr("is_evening_peak", "lane_vehicle_interaction") END AS r, regr_count("is_evening_peak", "lane_vehicle_interaction") AS n FROM t
UNION ALL
SELECT 'is_evening_peak' AS col_a, 'peak_lane_interaction' AS col_b, CASE WHEN regr_count("is_evening_peak", "peak_lane_interaction") >= 2 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "is_evening_peak" END) > 0 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "peak_lane_interaction" END) > 0 THEN corr("is_evening_peak", "peak_lane_interaction") END AS r, regr_count("is_evening_peak", "peak_lane_interaction") AS n FROM t
UNION ALL
SELECT 'is_late_night' AS col_a, 'demand' AS col_b, CASE WHEN regr_count("is_late_night", "demand") >= 2 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "is_late_night" END) > 0 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "demand" END) > 0 THEN corr("is_late_night", "demand") END AS r, regr_count("is_late_night", "demand") AS n FROM t
UNION ALL
SELECT 'is_late_night' AS col_a, 'day' AS col_b, CASE WHEN regr_count("is_late_night", "day") >= 2 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "is_late_night" END) > 0 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "day" END) > 0 THEN corr("is_late_night", "day") END AS r, regr_count("is_late_night", "day") AS n FROM t
UNION ALL
SELECT 'is_late_night' AS col_a, 'hour' AS col_b, CASE WHEN regr_count("is_late_night", "hour") >= 2 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "is_late_night" END) > 0 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "hour" END) > 0 THEN corr("is_late_night", "hour") END AS r, regr_count("is_late_night", "hour") AS n FROM t
UNION ALL
SELECT 'is_late_night' AS col_a, 'minute' AS col_b, CASE WHEN regr_count("is_late_night", "minute") >= 2 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "is_late_night" END) > 0 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "minute" END) > 0 THEN corr("is_late_night", "minute") END AS r, regr_count("is_late_night", "minute") AS n FROM t
UNION ALL
SELECT 'is_late_night' AS col_a, 'time_index' AS col_b, CASE WHEN regr_count("is_late_night", "time_index") >= 2 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "is_late_night" END) > 0 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "time_index" END) > 0 THEN corr("is_late_night", "time_index") END AS r, regr_count("is_late_night", "time_index") AS n FROM t
UNION ALL
SELECT 'is_late_night' AS col_a, 'total_minutes' AS col_b, CASE WHEN regr_count("is_late_night", "total_minutes") >= 2 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "is_late_night" END) > 0 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "total_minutes" END) > 0 THEN corr("is_late_night", "total_minutes") END AS r, regr_count("is_late_night", "total_minutes") AS n FROM t
UNION ALL
SELECT 'is_late_night' AS col_a, 'NumberofLanes' AS col_b, CASE WHEN regr_count("is_late_night", "NumberofLanes") >= 2 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "is_late_night" END) > 0 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "NumberofLanes" END) > 0 THEN corr("is_late_night", "NumberofLanes") END AS r, regr_count("is_late_night", "NumberofLanes") AS n FROM t
UNION ALL
SELECT 'is_late_night' AS col_a, 'Temperature' AS col_b, CASE WHEN regr_count("is_late_night", "Temperature") >= 2 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "is_late_night" END) > 0 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "Temperature" END) > 0 THEN corr("is_late_night", "Temperature") END AS r, regr_count("is_late_night", "Temperature") AS n FROM t
UNION ALL
SELECT 'is_late_night' AS col_a, 'temp_capped' AS col_b, CASE WHEN regr_count("is_late_night", "temp_capped") >= 2 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "is_late_night" END) > 0 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "temp_capped" END) > 0 THEN corr("is_late_night", "temp_capped") END AS r, regr_count("is_late_night", "temp_capped") AS n FROM t
UNION ALL
SELECT 'is_late_night' AS col_a, 'geo_lat' AS col_b, CASE WHEN regr_count("is_late_night", "geo_lat") >= 2 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "is_late_night" END) > 0 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "geo_lat" END) > 0 THEN corr("is_late_night", "geo_lat") END AS r, regr_count("is_late_night", "geo_lat") AS n FROM t
UNION ALL
SELECT 'is_late_night' AS col_a, 'geo_lon' AS col_b, CASE WHEN regr_count("is_late_night", "geo_lon") >= 2 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "is_late_night" END) > 0 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "geo_lon" END) > 0 THEN corr("is_late_night", "geo_lon") END AS r, regr_count("is_late_night", "geo_lon") AS n FROM t
UNION ALL
SELECT 'is_late_night' AS col_a, 'large_vehicle_allowed' AS col_b, CASE WHEN regr_count("is_late_night", "large_vehicle_allowed") >= 2 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "is_late_night" END) > 0 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 THEN corr("is_late_night", "large_vehicle_allowed") END AS r, regr_count("is_late_night", "large_vehicle_allowed") AS n FROM t
UNION ALL
SELECT 'is_late_night' AS col_a, 'has_landmark' AS col_b, CASE WHEN regr_count("is_late_night", "has_landmark") >= 2 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "is_late_night" END) > 0 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "has_landmark" END) > 0 THEN corr("is_late_night", "has_landmark") END AS r, regr_count("is_late_night", "has_landmark") AS n FROM t
UNION ALL
SELECT 'is_late_night' AS col_a, 'is_peak_hour' AS col_b, CASE WHEN regr_count("is_late_night", "is_peak_hour") >= 2 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "is_late_night" END) > 0 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "is_peak_hour" END) > 0 THEN corr("is_late_night", "is_peak_hour") END AS r, regr_count("is_late_night", "is_peak_hour") AS n FROM t
UNION ALL
SELECT 'is_late_night' AS col_a, 'is_morning_peak' AS col_b, CASE WHEN regr_count("is_late_night", "is_morning_peak") >= 2 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "is_late_night" END) > 0 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "is_morning_peak" END) > 0 THEN corr("is_late_night", "is_morning_peak") END AS r, regr_count("is_late_night", "is_morning_peak") AS n FROM t
UNION ALL
SELECT 'is_late_night' AS col_a, 'is_evening_peak' AS col_b, CASE WHEN regr_count("is_late_night", "is_evening_peak") >= 2 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "is_late_night" END) > 0 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "is_evening_peak" END) > 0 THEN corr("is_late_night", "is_evening_peak") END AS r, regr_count("is_late_night", "is_evening_peak") AS n FROM t
UNION ALL
SELECT 'is_late_night' AS col_a, 'is_late_night' AS col_b, CASE WHEN regr_count("is_late_night", "is_late_night") >= 2 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "is_late_night" END) > 0 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "is_late_night" END) > 0 THEN corr("is_late_night", "is_late_night") END AS r, regr_count("is_late_night", "is_late_night") AS n FROM t
UNION ALL
SELECT 'is_late_night' AS col_a, 'lane_vehicle_interaction' AS col_b, CASE WHEN regr_count("is_late_night", "lane_vehicle_interaction") >= 2 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "is_late_night" END) > 0 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 THEN corr("is_late_night", "lane_vehicle_interaction") END AS r, regr_count("is_late_night", "lane_vehicle_interaction") AS n FROM t
UNION ALL
SELECT 'is_late_night' AS col_a, 'peak_lane_interaction' AS col_b, CASE WHEN regr_count("is_late_night", "peak_lane_interaction") >= 2 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "is_late_night" END) > 0 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "peak_lane_interaction" END) > 0 THEN corr("is_late_night", "peak_lane_interaction") END AS r, regr_count("is_late_night", "peak_lane_interaction") AS n FROM t
UNION ALL
SELECT 'lane_vehicle_interaction' AS col_a, 'demand' AS col_b, CASE WHEN regr_count("lane_vehicle_interaction", "demand") >= 2 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "demand" END) > 0 THEN corr("lane_vehicle_interaction", "demand") END AS r, regr_count("lane_vehicle_interaction", "demand") AS n FROM t
UNION ALL
SELECT 'lane_vehicle_interaction' AS col_a, 'day' AS col_b, CASE WHEN regr_count("lane_vehicle_interaction", "day") >= 2 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "day" END) > 0 THEN corr("lane_vehicle_interaction", "day") END AS r, regr_count("lane_vehicle_interaction", "day") AS n FROM t
UNION ALL
SELECT 'lane_vehicle_interaction' AS col_a, 'hour' AS col_b, CASE WHEN regr_count("lane_vehicle_interaction", "hour") >= 2 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "hour" END) > 0 THEN corr("lane_vehicle_interaction", "hour") END AS r, regr_count("lane_vehicle_interaction", "hour") AS n FROM t
UNION ALL
SELECT 'lane_vehicle_interaction' AS col_a, 'minute' AS col_b, CASE WHEN regr_count("lane_vehicle_interaction", "minute") >= 2 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "minute" END) > 0 THEN corr("lane_vehicle_interaction", "minute") END AS r, regr_count("lane_vehicle_interaction", "minute") AS n FROM t
UNION ALL
SELECT 'lane_vehicle_interaction' AS col_a, 'time_index' AS col_b, CASE WHEN regr_count("lane_vehicle_interaction", "time_index") >= 2 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "time_index" END) > 0 THEN corr("lane_vehicle_interaction", "time_index") END AS r, regr_count("lane_vehicle_interaction", "time_index") AS n FROM t
UNION ALL
SELECT 'lane_vehicle_interaction' AS col_a, 'total_minutes' AS col_b, CASE WHEN regr_count("lane_vehicle_interaction", "total_minutes") >= 2 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "total_minutes" END) > 0 THEN corr("lane_vehicle_interaction", "total_minutes") END AS r, regr_count("lane_vehicle_interaction", "total_minutes") AS n FROM t
UNION ALL
SELECT 'lane_vehicle_interaction' AS col_a, 'NumberofLanes' AS col_b, CASE WHEN regr_count("lane_vehicle_interaction", "NumberofLanes") >= 2 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "NumberofLanes" END) > 0 THEN corr("lane_vehicle_interaction", "NumberofLanes") END AS r, regr_count("lane_vehicle_interaction", "NumberofLanes") AS n FROM t
UNION ALL
SELECT 'lane_vehicle_interaction' AS col_a, 'Temperature' AS col_b, CASE WHEN regr_count("lane_vehicle_interaction", "Temperature") >= 2 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "Temperature" END) > 0 THEN corr("lane_vehicle_interaction", "Temperature") END AS r, regr_count("lane_vehicle_interaction", "Temperature") AS n FROM t
UNION ALL
SELECT 'lane_vehicle_interaction' AS col_a, 'temp_capped' AS col_b, CASE WHEN regr_count("lane_vehicle_interaction", "temp_capped") >= 2 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "temp_capped" END) > 0 THEN corr("lane_vehicle_interaction", "temp_capped") END AS r, regr_count("lane_vehicle_interaction", "temp_capped") AS n FROM t
UNION ALL
SELECT 'lane_vehicle_interaction' AS col_a, 'geo_lat' AS col_b, CASE WHEN regr_count("lane_vehicle_interaction", "geo_lat") >= 2 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "geo_lat" END) > 0 THEN corr("lane_vehicle_interaction", "geo_lat") END AS r, regr_count("lane_vehicle_interaction", "geo_lat") AS n FROM t
UNION ALL
SELECT 'lane_vehicle_interaction' AS col_a, 'geo_lon' AS col_b, CASE WHEN regr_count("lane_vehicle_interaction", "geo_lon") >= 2 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "geo_lon" END) > 0 THEN corr("lane_vehicle_interaction", "geo_lon") END AS r, regr_count("lane_vehicle_interaction", "geo_lon") AS n FROM t
UNION ALL
SELECT 'lane_vehicle_interaction' AS col_a, 'large_vehicle_allowed' AS col_b, CASE WHEN regr_count("lane_vehicle_interaction", "large_vehicle_allowed") >= 2 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 THEN corr("lane_vehicle_interaction", "large_vehicle_allowed") END AS r, regr_count("lane_vehicle_interaction", "large_vehicle_allowed") AS n FROM t
UNION ALL
SELECT 'lane_vehicle_interaction' AS col_a, 'has_landmark' AS col_b, CASE WHEN regr_count("lane_vehicle_interaction", "has_landmark") >= 2 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "has_landmark" END) > 0 THEN corr("lane_vehicle_interaction", "has_landmark") END AS r, regr_count("lane_vehicle_interaction", "has_landmark") AS n FROM t
UNION ALL
SELECT 'lane_vehicle_interaction' AS col_a, 'is_peak_hour' AS col_b, CASE WHEN regr_count("lane_vehicle_interaction", "is_peak_hour") >= 2 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "is_peak_hour" END) > 0 THEN corr("lane_vehicle_interaction", "is_peak_hour") END AS r, regr_count("lane_vehicle_interaction", "is_peak_hour") AS n FROM t
UNION ALL
SELECT 'lane_vehicle_interaction' AS col_a, 'is_morning_peak' AS col_b, CASE WHEN regr_count("lane_vehicle_interaction", "is_morning_peak") >= 2 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "is_morning_peak" END) > 0 THEN corr("lane_vehicle_interaction", "is_morning_peak") END AS r, regr_count("lane_vehicle_interaction", "is_morning_peak") AS n FROM t
UNION ALL
SELECT 'lane_vehicle_interaction' AS col_a, 'is_evening_peak' AS col_b, CASE WHEN regr_count("lane_vehicle_interaction", "is_evening_peak") >= 2 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "is_evening_peak" END) > 0 THEN corr("lane_vehicle_interaction", "is_evening_peak") END AS r, regr_count("lane_vehicle_interaction", "is_evening_peak") AS n FROM t
UNION ALL
SELECT 'lane_vehicle_interaction' AS col_a, 'is_late_night' AS col_b, CASE WHEN regr_count("lane_vehicle_interaction", "is_late_night") >= 2 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "is_late_night" END) > 0 THEN corr("lane_vehicle_interaction", "is_late_night") END AS r, regr_count("lane_vehicle_interaction", "is_late_night") AS n FROM t
UNION ALL
SELECT 'lane_vehicle_interaction' AS col_a, 'lane_vehicle_interaction' AS col_b, CASE WHEN regr_count("lane_vehicle_interaction", "lane_vehicle_interaction") >= 2 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 THEN corr("lane_vehicle_interaction", "lane_vehicle_interaction") END AS r, regr_count("lane_vehicle_interaction", "lane_vehicle_interaction") AS n FROM t
UNION ALL
SELECT 'lane_vehicle_interaction' AS col_a, 'peak_lane_interaction' AS col_b, CASE WHEN regr_count("lane_vehicle_interaction", "peak_lane_interaction") >= 2 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "peak_lane_interaction" END) > 0 THEN corr("lane_vehicle_interaction", "peak_lane_interaction") END AS r, regr_count("lane_vehicle_interaction", "peak_lane_interaction") AS n FROM t
UNION ALL
SELECT 'peak_lane_interaction' AS col_a, 'demand' AS col_b, CASE WHEN regr_count("peak_lane_interaction", "demand") >= 2 AND var_pop(CASE WHEN "demand" IS NOT NULL THEN "peak_lane_interaction" END) > 0 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "demand" END) > 0 THEN corr("peak_lane_interaction", "demand") END AS r, regr_count("peak_lane_interaction", "demand") AS n FROM t
UNION ALL
SELECT 'peak_lane_interaction' AS col_a, 'day' AS col_b, CASE WHEN regr_count("peak_lane_interaction", "day") >= 2 AND var_pop(CASE WHEN "day" IS NOT NULL THEN "peak_lane_interaction" END) > 0 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "day" END) > 0 THEN corr("peak_lane_interaction", "day") END AS r, regr_count("peak_lane_interaction", "day") AS n FROM t
UNION ALL
SELECT 'peak_lane_interaction' AS col_a, 'hour' AS col_b, CASE WHEN regr_count("peak_lane_interaction", "hour") >= 2 AND var_pop(CASE WHEN "hour" IS NOT NULL THEN "peak_lane_interaction" END) > 0 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "hour" END) > 0 THEN corr("peak_lane_interaction", "hour") END AS r, regr_count("peak_lane_interaction", "hour") AS n FROM t
UNION ALL
SELECT 'peak_lane_interaction' AS col_a, 'minute' AS col_b, CASE WHEN regr_count("peak_lane_interaction", "minute") >= 2 AND var_pop(CASE WHEN "minute" IS NOT NULL THEN "peak_lane_interaction" END) > 0 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "minute" END) > 0 THEN corr("peak_lane_interaction", "minute") END AS r, regr_count("peak_lane_interaction", "minute") AS n FROM t
UNION ALL
SELECT 'peak_lane_interaction' AS col_a, 'time_index' AS col_b, CASE WHEN regr_count("peak_lane_interaction", "time_index") >= 2 AND var_pop(CASE WHEN "time_index" IS NOT NULL THEN "peak_lane_interaction" END) > 0 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "time_index" END) > 0 THEN corr("peak_lane_interaction", "time_index") END AS r, regr_count("peak_lane_interaction", "time_index") AS n FROM t
UNION ALL
SELECT 'peak_lane_interaction' AS col_a, 'total_minutes' AS col_b, CASE WHEN regr_count("peak_lane_interaction", "total_minutes") >= 2 AND var_pop(CASE WHEN "total_minutes" IS NOT NULL THEN "peak_lane_interaction" END) > 0 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "total_minutes" END) > 0 THEN corr("peak_lane_interaction", "total_minutes") END AS r, regr_count("peak_lane_interaction", "total_minutes") AS n FROM t
UNION ALL
SELECT 'peak_lane_interaction' AS col_a, 'NumberofLanes' AS col_b, CASE WHEN regr_count("peak_lane_interaction", "NumberofLanes") >= 2 AND var_pop(CASE WHEN "NumberofLanes" IS NOT NULL THEN "peak_lane_interaction" END) > 0 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "NumberofLanes" END) > 0 THEN corr("peak_lane_interaction", "NumberofLanes") END AS r, regr_count("peak_lane_interaction", "NumberofLanes") AS n FROM t
UNION ALL
SELECT 'peak_lane_interaction' AS col_a, 'Temperature' AS col_b, CASE WHEN regr_count("peak_lane_interaction", "Temperature") >= 2 AND var_pop(CASE WHEN "Temperature" IS NOT NULL THEN "peak_lane_interaction" END) > 0 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "Temperature" END) > 0 THEN corr("peak_lane_interaction", "Temperature") END AS r, regr_count("peak_lane_interaction", "Temperature") AS n FROM t
UNION ALL
SELECT 'peak_lane_interaction' AS col_a, 'temp_capped' AS col_b, CASE WHEN regr_count("peak_lane_interaction", "temp_capped") >= 2 AND var_pop(CASE WHEN "temp_capped" IS NOT NULL THEN "peak_lane_interaction" END) > 0 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "temp_capped" END) > 0 THEN corr("peak_lane_interaction", "temp_capped") END AS r, regr_count("peak_lane_interaction", "temp_capped") AS n FROM t
UNION ALL
SELECT 'peak_lane_interaction' AS col_a, 'geo_lat' AS col_b, CASE WHEN regr_count("peak_lane_interaction", "geo_lat") >= 2 AND var_pop(CASE WHEN "geo_lat" IS NOT NULL THEN "peak_lane_interaction" END) > 0 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "geo_lat" END) > 0 THEN corr("peak_lane_interaction", "geo_lat") END AS r, regr_count("peak_lane_interaction", "geo_lat") AS n FROM t
UNION ALL
SELECT 'peak_lane_interaction' AS col_a, 'geo_lon' AS col_b, CASE WHEN regr_count("peak_lane_interaction", "geo_lon") >= 2 AND var_pop(CASE WHEN "geo_lon" IS NOT NULL THEN "peak_lane_interaction" END) > 0 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "geo_lon" END) > 0 THEN corr("peak_lane_interaction", "geo_lon") END AS r, regr_count("peak_lane_interaction", "geo_lon") AS n FROM t
UNION ALL
SELECT 'peak_lane_interaction' AS col_a, 'large_vehicle_allowed' AS col_b, CASE WHEN regr_count("peak_lane_interaction", "large_vehicle_allowed") >= 2 AND var_pop(CASE WHEN "large_vehicle_allowed" IS NOT NULL THEN "peak_lane_interaction" END) > 0 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "large_vehicle_allowed" END) > 0 THEN corr("peak_lane_interaction", "large_vehicle_allowed") END AS r, regr_count("peak_lane_interaction", "large_vehicle_allowed") AS n FROM t
UNION ALL
SELECT 'peak_lane_interaction' AS col_a, 'has_landmark' AS col_b, CASE WHEN regr_count("peak_lane_interaction", "has_landmark") >= 2 AND var_pop(CASE WHEN "has_landmark" IS NOT NULL THEN "peak_lane_interaction" END) > 0 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "has_landmark" END) > 0 THEN corr("peak_lane_interaction", "has_landmark") END AS r, regr_count("peak_lane_interaction", "has_landmark") AS n FROM t
UNION ALL
SELECT 'peak_lane_interaction' AS col_a, 'is_peak_hour' AS col_b, CASE WHEN regr_count("peak_lane_interaction", "is_peak_hour") >= 2 AND var_pop(CASE WHEN "is_peak_hour" IS NOT NULL THEN "peak_lane_interaction" END) > 0 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "is_peak_hour" END) > 0 THEN corr("peak_lane_interaction", "is_peak_hour") END AS r, regr_count("peak_lane_interaction", "is_peak_hour") AS n FROM t
UNION ALL
SELECT 'peak_lane_interaction' AS col_a, 'is_morning_peak' AS col_b, CASE WHEN regr_count("peak_lane_interaction", "is_morning_peak") >= 2 AND var_pop(CASE WHEN "is_morning_peak" IS NOT NULL THEN "peak_lane_interaction" END) > 0 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "is_morning_peak" END) > 0 THEN corr("peak_lane_interaction", "is_morning_peak") END AS r, regr_count("peak_lane_interaction", "is_morning_peak") AS n FROM t
UNION ALL
SELECT 'peak_lane_interaction' AS col_a, 'is_evening_peak' AS col_b, CASE WHEN regr_count("peak_lane_interaction", "is_evening_peak") >= 2 AND var_pop(CASE WHEN "is_evening_peak" IS NOT NULL THEN "peak_lane_interaction" END) > 0 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "is_evening_peak" END) > 0 THEN corr("peak_lane_interaction", "is_evening_peak") END AS r, regr_count("peak_lane_interaction", "is_evening_peak") AS n FROM t
UNION ALL
SELECT 'peak_lane_interaction' AS col_a, 'is_late_night' AS col_b, CASE WHEN regr_count("peak_lane_interaction", "is_late_night") >= 2 AND var_pop(CASE WHEN "is_late_night" IS NOT NULL THEN "peak_lane_interaction" END) > 0 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "is_late_night" END) > 0 THEN corr("peak_lane_interaction", "is_late_night") END AS r, regr_count("peak_lane_interaction", "is_late_night") AS n FROM t
UNION ALL
SELECT 'peak_lane_interaction' AS col_a, 'lane_vehicle_interaction' AS col_b, CASE WHEN regr_count("peak_lane_interaction", "lane_vehicle_interaction") >= 2 AND var_pop(CASE WHEN "lane_vehicle_interaction" IS NOT NULL THEN "peak_lane_interaction" END) > 0 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "lane_vehicle_interaction" END) > 0 THEN corr("peak_lane_interaction", "lane_vehicle_interaction") END AS r, regr_count("peak_lane_interaction", "lane_vehicle_interaction") AS n FROM t
UNION ALL
SELECT 'peak_lane_interaction' AS col_a, 'peak_lane_interaction' AS col_b, CASE WHEN regr_count("peak_lane_interaction", "peak_lane_interaction") >= 2 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "peak_lane_interaction" END) > 0 AND var_pop(CASE WHEN "peak_lane_interaction" IS NOT NULL THEN "peak_lane_interaction" END) > 0 THEN corr("peak_lane_interaction", "peak_lane_interaction") END AS r, regr_count("peak_lane_interaction", "peak_lane_interaction") AS n FROM t
