-- Shared CTEs: the cleaned, imputed observation table in DuckDB SQL, written
-- the direct way (bit-by-bit geohash decode, one CASE per fill level).
-- Query files include it where they write /*@clean*/ after WITH.
na(tok) AS (
    VALUES (''), ('NA'), ('N/A'), ('n/a'), ('NULL'), ('null'), ('None'), ('NaN'), ('nan'),
           ('-NaN'), ('-nan'), ('<NA>'), ('#NA'), ('#N/A'), ('#N/A N/A'), ('1.#IND'),
           ('-1.#IND'), ('1.#QNAN'), ('-1.#QNAN')
),
raw_stacked AS (
    SELECT TRUE AS is_train, "Index", geohash, "day", "timestamp", demand, RoadType,
           NumberofLanes, LargeVehicles, Landmarks, Temperature, Weather
    FROM demand_train
    UNION ALL
    SELECT FALSE, "Index", geohash, "day", "timestamp", CAST(NULL AS DOUBLE), RoadType,
           NumberofLanes, LargeVehicles, Landmarks, Temperature, Weather
    FROM demand_test
),
stacked AS (
    SELECT is_train, "Index", "day", demand,
           CASE WHEN geohash IN (SELECT tok FROM na) THEN NULL ELSE geohash END AS geohash,
           CASE WHEN "timestamp" IN (SELECT tok FROM na) THEN NULL ELSE "timestamp" END AS ts,
           CASE WHEN RoadType IN (SELECT tok FROM na) THEN NULL ELSE RoadType END AS road,
           CASE WHEN NumberofLanes IN (SELECT tok FROM na) THEN NULL ELSE NumberofLanes END AS lanes_txt,
           CASE WHEN LargeVehicles IN (SELECT tok FROM na) THEN NULL ELSE LargeVehicles END AS lv,
           CASE WHEN Landmarks IN (SELECT tok FROM na) THEN NULL ELSE Landmarks END AS lm,
           CASE WHEN Temperature IN (SELECT tok FROM na) THEN NULL ELSE Temperature END AS temp_txt,
           CASE WHEN Weather IN (SELECT tok FROM na) THEN NULL ELSE Weather END AS wx
    FROM raw_stacked
),
parts AS (
    SELECT *, string_split(ts, ':')[1] AS p1, string_split(ts, ':')[2] AS p2,
           coalesce(geohash, 'nan') AS gkey
    FROM stacked
),
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(p1, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(p1 AS DOUBLE)) AS INTEGER) END AS h_raw,
        CASE WHEN regexp_full_match(p2, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(p2 AS DOUBLE)) AS INTEGER) END AS m_raw,
        CASE WHEN regexp_full_match(lanes_txt, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(lanes_txt AS DOUBLE) END AS lanes_num,
        CASE WHEN regexp_full_match(temp_txt, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(temp_txt AS DOUBLE) END AS temp_num,
        regexp_replace(coalesce(road, 'Unknown'), '^\s+|\s+$', '', 'g') AS c_road,
        regexp_replace(coalesce(lv, 'Unknown'), '^\s+|\s+$', '', 'g') AS c_lv,
        regexp_replace(coalesce(lm, 'Unknown'), '^\s+|\s+$', '', 'g') AS c_lm,
        regexp_replace(coalesce(wx, 'Unknown'), '^\s+|\s+$', '', 'g') AS c_wx,
        lower(coalesce(geohash, 'nan')) AS gl
    FROM parts
),
prep AS (
    SELECT is_train, "Index", "day", demand, ts AS "timestamp",
        coalesce(h_raw, 0) AS hour, coalesce(m_raw, 0) AS minute,
        CAST(coalesce(h_raw, 0) * 4 + floor(coalesce(m_raw, 0) / 15.0) AS INTEGER) AS time_index,
        coalesce(h_raw, 0) * 60 + coalesce(m_raw, 0) AS total_minutes,
        CASE WHEN h_raw IS NULL OR m_raw IS NULL THEN 1 ELSE 0 END AS timestamp_invalid,
        sin(coalesce(h_raw, 0) * 6.283185307179586 / 24) AS hour_sin,
        cos(coalesce(h_raw, 0) * 6.283185307179586 / 24) AS hour_cos,
        sin(CAST(coalesce(h_raw, 0) * 4 + floor(coalesce(m_raw, 0) / 15.0) AS INTEGER) * 6.283185307179586 / 96) AS time_index_sin,
        cos(CAST(coalesce(h_raw, 0) * 4 + floor(coalesce(m_raw, 0) / 15.0) AS INTEGER) * 6.283185307179586 / 96) AS time_index_cos,
        CASE WHEN coalesce(h_raw, 0) BETWEEN 7 AND 10 THEN 1 ELSE 0 END AS is_morning_peak,
        CASE WHEN coalesce(h_raw, 0) BETWEEN 16 AND 19 THEN 1 ELSE 0 END AS is_evening_peak,
        CASE WHEN coalesce(h_raw, 0) BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS is_late_night,
        CASE WHEN coalesce(h_raw, 0) BETWEEN 7 AND 10 OR coalesce(h_raw, 0) BETWEEN 16 AND 19 THEN 1 ELSE 0 END AS is_peak_hour,
        gkey AS geohash, substr(gkey, 1, 3) AS geohash_prefix_3, substr(gkey, 1, 4) AS geohash_prefix_4,
        substr(gkey, 1, 5) AS geohash_prefix_5,
        CASE WHEN regexp_full_match(gl, '[0123456789bcdefghjkmnpqrstuvwxyz]+') THEN
            list_sum(list_transform(range(0, 5 * length(gl)), lambda b:
                CASE WHEN b % 2 = 1 THEN
                    (2 * (((instr('0123456789bcdefghjkmnpqrstuvwxyz', substr(gl, CAST(b // 5 + 1 AS INTEGER), 1)) - 1) >> CAST(4 - b % 5 AS INTEGER)) & 1) - 1)
                    * 90.0 / pow(2, b // 2 + 1)
                ELSE 0.0 END)) END AS geo_lat,
        CASE WHEN regexp_full_match(gl, '[0123456789bcdefghjkmnpqrstuvwxyz]+') THEN
            list_sum(list_transform(range(0, 5 * length(gl)), lambda b:
                CASE WHEN b % 2 = 0 THEN
                    (2 * (((instr('0123456789bcdefghjkmnpqrstuvwxyz', substr(gl, CAST(b // 5 + 1 AS INTEGER), 1)) - 1) >> CAST(4 - b % 5 AS INTEGER)) & 1) - 1)
                    * 180.0 / pow(2, b // 2 + 1)
                ELSE 0.0 END)) END AS geo_lon,
        CASE WHEN road IS NULL THEN 1 ELSE 0 END AS RoadType_was_missing,
        CASE WHEN wx IS NULL THEN 1 ELSE 0 END AS Weather_was_missing,
        CASE WHEN temp_txt IS NULL THEN 1 ELSE 0 END AS Temperature_was_missing,
        c_road AS RoadType, c_lv AS LargeVehicles, c_lm AS Landmarks, c_wx AS Weather,
        CASE WHEN lower(c_lv) = 'allowed' THEN 1 ELSE 0 END AS large_vehicle_allowed,
        CASE WHEN lower(c_lm) = 'yes' THEN 1 ELSE 0 END AS has_landmark,
        c_road || '_' || c_wx AS road_weather,
        lanes_num, temp_num
    FROM parsed
),
fit_global AS (
    SELECT median(lanes_num) AS lane_fill, median(temp_num) AS temp_global,
           quantile_cont(temp_num, 0.01) AS cap_lo, quantile_cont(temp_num, 0.99) AS cap_hi
    FROM prep WHERE is_train
),
fit_wh AS (
    SELECT Weather, hour, median(temp_num) AS t_wh FROM prep
    WHERE is_train AND temp_num IS NOT NULL GROUP BY Weather, hour
),
fit_w AS (
    SELECT Weather, median(temp_num) AS t_w FROM prep
    WHERE is_train AND temp_num IS NOT NULL GROUP BY Weather
),
clean AS (
    SELECT p.*,
        CAST(trunc(coalesce(p.lanes_num, g.lane_fill)) AS INTEGER) AS NumberofLanes,
        coalesce(p.temp_num, wh.t_wh, w.t_w, g.temp_global) AS Temperature,
        CASE WHEN p.temp_num IS NOT NULL THEN 'self' WHEN wh.t_wh IS NOT NULL THEN 'weather_hour'
             WHEN w.t_w IS NOT NULL THEN 'weather' ELSE 'global' END AS temp_source,
        g.cap_lo, g.cap_hi
    FROM prep p CROSS JOIN fit_global g
    LEFT JOIN fit_wh wh ON wh.Weather = p.Weather AND wh.hour = p.hour
    LEFT JOIN fit_w w ON w.Weather = p.Weather
),
cleaned AS (
    SELECT *,
        CASE WHEN NumberofLanes >= 4 THEN 1 ELSE 0 END AS has_many_lanes,
        NumberofLanes * large_vehicle_allowed AS lane_vehicle_interaction,
        is_peak_hour * NumberofLanes AS peak_lane_interaction,
        CASE WHEN Temperature < cap_lo THEN cap_lo WHEN Temperature > cap_hi THEN cap_hi
             ELSE Temperature END AS temp_capped
    FROM clean
)
