WITH keyed AS (
    SELECT obs_id, CASE WHEN geohash IS NULL OR geohash IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 'nan' ELSE geohash END AS geohash
    FROM demand_feed
),
per AS (SELECT geohash, count(DISTINCT obs_id) AS observations FROM keyed GROUP BY geohash)
SELECT geohash, observations, observations / (SELECT count(DISTINCT obs_id) FROM demand_feed) AS share FROM per
