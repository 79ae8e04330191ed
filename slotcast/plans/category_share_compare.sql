WITH long AS (
    SELECT 'RoadType' AS "column", CASE WHEN "RoadType" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "RoadType" END AS level, TRUE AS tr FROM demand_train UNION ALL SELECT 'RoadType', CASE WHEN "RoadType" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "RoadType" END, FALSE FROM demand_test
    UNION ALL SELECT 'LargeVehicles' AS "column", CASE WHEN "LargeVehicles" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "LargeVehicles" END AS level, TRUE AS tr FROM demand_train UNION ALL SELECT 'LargeVehicles', CASE WHEN "LargeVehicles" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "LargeVehicles" END, FALSE FROM demand_test
    UNION ALL SELECT 'Landmarks' AS "column", CASE WHEN "Landmarks" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Landmarks" END AS level, TRUE AS tr FROM demand_train UNION ALL SELECT 'Landmarks', CASE WHEN "Landmarks" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Landmarks" END, FALSE FROM demand_test
    UNION ALL SELECT 'Weather' AS "column", CASE WHEN "Weather" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Weather" END AS level, TRUE AS tr FROM demand_train UNION ALL SELECT 'Weather', CASE WHEN "Weather" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Weather" END, FALSE FROM demand_test
    UNION ALL SELECT 'NumberofLanes' AS "column", CASE WHEN "NumberofLanes" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "NumberofLanes" END AS level, TRUE AS tr FROM demand_train UNION ALL SELECT 'NumberofLanes', CASE WHEN "NumberofLanes" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "NumberofLanes" END, FALSE FROM demand_test
),
n AS (SELECT (SELECT count(*) FROM demand_train) AS ntr, (SELECT count(*) FROM demand_test) AS nte),
s AS (SELECT "column", level, count_if(tr) / any_value(n.ntr) AS trs, count_if(NOT tr) / any_value(n.nte) AS tes
      FROM long CROSS JOIN n GROUP BY "column", level)
SELECT "column", level, round_even(trs * 100, 2) AS train_pct, round_even(tes * 100, 2) AS test_pct,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY trs DESC, tes DESC, level ASC NULLS FIRST) AS INTEGER) AS "rank"
FROM s
