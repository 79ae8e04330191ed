WITH tagged AS (SELECT * FROM demand_feed),
slots AS (
    SELECT *, TIMESTAMPTZ '2024-01-01 00:00:00+00' + to_days(CAST("day" - 1 AS INTEGER))
              + to_hours(TRY_CAST(regexp_extract("timestamp", '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:[0-5][0-9])?', 1) AS INTEGER))
              + to_minutes(TRY_CAST(regexp_extract("timestamp", '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:[0-5][0-9])?', 2) AS INTEGER))
              + INTERVAL 15 MINUTE AS slot_end,
           CAST(TRY_CAST(regexp_extract("timestamp", '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:[0-5][0-9])?', 1) AS INTEGER) * 4
                + floor(TRY_CAST(regexp_extract("timestamp", '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:[0-5][0-9])?', 2) AS INTEGER) / 15) AS INTEGER) AS time_index
    FROM tagged
),
b AS (
    SELECT *, CASE WHEN "timestamp" IS NULL OR NOT regexp_full_match("timestamp", '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:[0-5][0-9])?') THEN 'unparsed'
                   WHEN received_at - slot_end <= INTERVAL 15 MINUTE THEN 'on_time'
                   WHEN received_at - slot_end <= INTERVAL 2 HOUR THEN 'delayed'
                   WHEN received_at - slot_end <= INTERVAL 24 HOUR THEN 'late' ELSE 'very_late' END AS bucket
    FROM slots
),
revised AS (
    SELECT obs_id FROM demand_feed GROUP BY obs_id
    HAVING count(DISTINCT demand) + max(CASE WHEN demand IS NULL THEN 1 ELSE 0 END) > 1
),
dups AS (
    SELECT "day", bucket, sum(n - 1) AS repeat_rows FROM (
        SELECT "day", bucket, obs_id, geohash, "timestamp", demand, received_at, count(*) AS n
        FROM b GROUP BY ALL) GROUP BY "day", bucket
)
SELECT b."day", b.bucket, count(*) AS "rows", CAST(any_value(d.repeat_rows) AS BIGINT) AS repeat_rows,
       count(DISTINCT b.obs_id) AS obs_ids,
       count(DISTINCT CASE WHEN b.obs_id IN (SELECT obs_id FROM revised) THEN b.obs_id END) AS revised
FROM b JOIN dups d ON d."day" = b."day" AND d.bucket = b.bucket
GROUP BY b."day", b.bucket
