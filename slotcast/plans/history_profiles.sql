WITH /*@clean*/ ref AS (SELECT * FROM cleaned WHERE is_train AND "day" = 48),
joined AS (
    SELECT c.is_train, c."Index", c."day",
        (SELECT avg(t.demand) FROM ref t WHERE t.geohash = c.geohash AND t.time_index = c.time_index) AS hist_geo_time_raw,
        (SELECT avg(t.demand) FROM ref t WHERE t.geohash = c.geohash AND t.hour = c.hour) AS hist_geo_hour_raw,
        (SELECT avg(t.demand) FROM ref t WHERE t.geohash = c.geohash) AS hist_geo_raw,
        (SELECT avg(t.demand) FROM ref t WHERE t.geohash_prefix_5 = c.geohash_prefix_5 AND t.time_index = c.time_index) AS hist_prefix5_time_raw,
        (SELECT avg(t.demand) FROM ref t WHERE t.geohash_prefix_4 = c.geohash_prefix_4 AND t.time_index = c.time_index) AS hist_prefix4_time_raw,
        (SELECT avg(t.demand) FROM ref t WHERE t.road_weather = c.road_weather AND t.time_index = c.time_index) AS hist_road_weather_time_raw,
        (SELECT avg(t.demand) FROM ref t WHERE t.NumberofLanes = c.NumberofLanes AND t.time_index = c.time_index) AS hist_lane_time_raw,
        (SELECT avg(t.demand) FROM ref t WHERE t.time_index = c.time_index) AS hist_time_raw,
        (SELECT avg(t.demand) FROM ref t WHERE t.hour = c.hour) AS hist_hour_raw
    FROM cleaned c
),
joined_m AS (
    SELECT is_train, "Index", "day",
        CASE WHEN is_train AND "day" = 48 THEN NULL ELSE hist_geo_time_raw END AS hist_geo_time_m,
        CASE WHEN is_train AND "day" = 48 THEN NULL ELSE hist_geo_hour_raw END AS hist_geo_hour_m,
        CASE WHEN is_train AND "day" = 48 THEN NULL ELSE hist_geo_raw END AS hist_geo_m,
        CASE WHEN is_train AND "day" = 48 THEN NULL ELSE hist_prefix5_time_raw END AS hist_prefix5_time_m,
        CASE WHEN is_train AND "day" = 48 THEN NULL ELSE hist_prefix4_time_raw END AS hist_prefix4_time_m,
        CASE WHEN is_train AND "day" = 48 THEN NULL ELSE hist_road_weather_time_raw END AS hist_road_weather_time_m,
        CASE WHEN is_train AND "day" = 48 THEN NULL ELSE hist_lane_time_raw END AS hist_lane_time_m,
        CASE WHEN is_train AND "day" = 48 THEN NULL ELSE hist_time_raw END AS hist_time_m,
        CASE WHEN is_train AND "day" = 48 THEN NULL ELSE hist_hour_raw END AS hist_hour_m
    FROM joined
),
fill AS (
    SELECT
        (SELECT median(hist_geo_time_m) FROM joined_m WHERE is_train AND "day" > 48) AS hist_geo_time_f,
        (SELECT median(hist_geo_hour_m) FROM joined_m WHERE is_train AND "day" > 48) AS hist_geo_hour_f,
        (SELECT median(hist_geo_m) FROM joined_m WHERE is_train AND "day" > 48) AS hist_geo_f,
        (SELECT median(hist_prefix5_time_m) FROM joined_m WHERE is_train AND "day" > 48) AS hist_prefix5_time_f,
        (SELECT median(hist_prefix4_time_m) FROM joined_m WHERE is_train AND "day" > 48) AS hist_prefix4_time_f,
        (SELECT median(hist_road_weather_time_m) FROM joined_m WHERE is_train AND "day" > 48) AS hist_road_weather_time_f,
        (SELECT median(hist_lane_time_m) FROM joined_m WHERE is_train AND "day" > 48) AS hist_lane_time_f,
        (SELECT median(hist_time_m) FROM joined_m WHERE is_train AND "day" > 48) AS hist_time_f,
        (SELECT median(hist_hour_m) FROM joined_m WHERE is_train AND "day" > 48) AS hist_hour_f,
        (SELECT avg(demand) FROM ref) AS ref_mean
),
final AS (
    SELECT j.is_train, j."Index",
    coalesce(j.hist_geo_time_m, f.hist_geo_time_f, f.ref_mean) AS hist_geo_time,
    coalesce(j.hist_geo_hour_m, f.hist_geo_hour_f, f.ref_mean) AS hist_geo_hour,
    coalesce(j.hist_geo_m, f.hist_geo_f, f.ref_mean) AS hist_geo,
    coalesce(j.hist_prefix5_time_m, f.hist_prefix5_time_f, f.ref_mean) AS hist_prefix5_time,
    coalesce(j.hist_prefix4_time_m, f.hist_prefix4_time_f, f.ref_mean) AS hist_prefix4_time,
    coalesce(j.hist_road_weather_time_m, f.hist_road_weather_time_f, f.ref_mean) AS hist_road_weather_time,
    coalesce(j.hist_lane_time_m, f.hist_lane_time_f, f.ref_mean) AS hist_lane_time,
    coalesce(j.hist_time_m, f.hist_time_f, f.ref_mean) AS hist_time,
    coalesce(j.hist_hour_m, f.hist_hour_f, f.ref_mean) AS hist_hour
    FROM joined_m j CROSS JOIN fill f
)
SELECT *, hist_geo_time - hist_geo AS hist_geo_time_diff_from_geo,
       hist_geo_time / (hist_geo + 0.000001) AS hist_geo_time_ratio
FROM final
