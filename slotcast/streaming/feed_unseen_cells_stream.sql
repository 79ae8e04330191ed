WITH f AS (
    SELECT obs_id, received_at, CASE WHEN geohash IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE geohash END AS geohash FROM demand_feed
),
t AS (SELECT DISTINCT geohash FROM demand_train WHERE geohash IS NOT NULL AND geohash NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))
SELECT geohash, min(received_at) AS first_received_at, count(DISTINCT obs_id) AS observations
FROM f WHERE geohash IS NOT NULL AND geohash NOT IN (SELECT geohash FROM t)
GROUP BY geohash
