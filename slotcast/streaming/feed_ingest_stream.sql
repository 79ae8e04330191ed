WITH tagged AS (
    SELECT *, CASE
        WHEN geohash IS NULL OR geohash IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
             OR NOT regexp_full_match(lower(geohash), '[0123456789bcdefghjkmnpqrstuvwxyz]{1,12}') THEN 'geohash'
        WHEN "timestamp" IS NULL OR NOT regexp_full_match("timestamp", '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:[0-5][0-9])?') THEN 'timestamp'
        WHEN demand IS NULL OR demand < 0 OR demand > 1 THEN 'demand' END AS reason
    FROM demand_feed
)
SELECT DISTINCT obs_id, geohash, "day", "timestamp", demand, received_at FROM tagged WHERE reason IS NULL
