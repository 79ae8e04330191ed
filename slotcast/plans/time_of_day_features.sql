WITH /*@clean*/ x AS (SELECT 1)
SELECT is_train, "Index", hour, minute, time_index, total_minutes, timestamp_invalid,
       hour_sin, hour_cos, time_index_sin, time_index_cos,
       is_morning_peak, is_evening_peak, is_late_night, is_peak_hour
FROM prep
