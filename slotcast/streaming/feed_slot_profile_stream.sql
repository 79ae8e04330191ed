WITH tagged AS (
    SELECT *, CASE
        WHEN geohash IS NULL OR geohash IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
             OR NOT regexp_full_match(lower(geohash), '[0123456789bcdefghjkmnpqrstuvwxyz]{1,12}') THEN 'geohash'
        WHEN "timestamp" IS NULL OR NOT regexp_full_match("timestamp", '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:[0-5][0-9])?') THEN 'timestamp'
        WHEN demand IS NULL OR demand < 0 OR demand > 1 THEN 'demand' END AS reason
    FROM demand_feed
),
slots AS (
    SELECT *, TIMESTAMPTZ '2024-01-01 00:00:00+00' + to_days(CAST("day" - 1 AS INTEGER))
              + to_hours(CAST(regexp_extract("timestamp", '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:[0-5][0-9])?', 1) AS INTEGER))
              + to_minutes(CAST(regexp_extract("timestamp", '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:[0-5][0-9])?', 2) AS INTEGER))
              + INTERVAL 15 MINUTE AS slot_end,
           CAST(CAST(regexp_extract("timestamp", '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:[0-5][0-9])?', 1) AS INTEGER) * 4
                + floor(CAST(regexp_extract("timestamp", '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:[0-5][0-9])?', 2) AS INTEGER) / 15) AS INTEGER) AS time_index
    FROM tagged WHERE reason IS NULL
),
counted AS (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC, demand DESC) AS rn
    FROM slots WHERE received_at <= slot_end + INTERVAL 2 HOUR
)
SELECT "day", time_index, avg(demand) AS mean_demand, count(DISTINCT obs_id) AS observations
FROM counted WHERE rn = 1 GROUP BY "day", time_index
