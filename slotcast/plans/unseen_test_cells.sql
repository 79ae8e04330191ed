WITH te AS (SELECT DISTINCT geohash FROM demand_test WHERE geohash IS NOT NULL AND geohash NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')),
tr AS (SELECT DISTINCT geohash FROM demand_train WHERE geohash IS NOT NULL AND geohash NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))
SELECT (SELECT count(*) FROM te) AS test_cells,
       (SELECT count(*) FROM te WHERE geohash NOT IN (SELECT geohash FROM tr)) AS unseen_cells
