SELECT 'demand_train' AS "table", 'Index' AS "column", 'bigint' AS dtype, count_if(("Index") IS NULL) AS missing_count, round_even(100.0 * count_if(("Index") IS NULL) / count(*), 2) AS missing_pct, count(DISTINCT "Index") AS unique_count FROM demand_train
UNION ALL
SELECT 'demand_train' AS "table", 'geohash' AS "column", 'string' AS dtype, count_if((CASE WHEN "geohash" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "geohash" END) IS NULL) AS missing_count, round_even(100.0 * count_if((CASE WHEN "geohash" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "geohash" END) IS NULL) / count(*), 2) AS missing_pct, count(DISTINCT CASE WHEN "geohash" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "geohash" END) AS unique_count FROM demand_train
UNION ALL
SELECT 'demand_train' AS "table", 'day' AS "column", 'int' AS dtype, count_if(("day") IS NULL) AS missing_count, round_even(100.0 * count_if(("day") IS NULL) / count(*), 2) AS missing_pct, count(DISTINCT "day") AS unique_count FROM demand_train
UNION ALL
SELECT 'demand_train' AS "table", 'timestamp' AS "column", 'string' AS dtype, count_if((CASE WHEN "timestamp" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "timestamp" END) IS NULL) AS missing_count, round_even(100.0 * count_if((CASE WHEN "timestamp" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "timestamp" END) IS NULL) / count(*), 2) AS missing_pct, count(DISTINCT CASE WHEN "timestamp" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "timestamp" END) AS unique_count FROM demand_train
UNION ALL
SELECT 'demand_train' AS "table", 'demand' AS "column", 'double' AS dtype, count_if(("demand") IS NULL) AS missing_count, round_even(100.0 * count_if(("demand") IS NULL) / count(*), 2) AS missing_pct, count(DISTINCT "demand") AS unique_count FROM demand_train
UNION ALL
SELECT 'demand_train' AS "table", 'RoadType' AS "column", 'string' AS dtype, count_if((CASE WHEN "RoadType" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "RoadType" END) IS NULL) AS missing_count, round_even(100.0 * count_if((CASE WHEN "RoadType" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "RoadType" END) IS NULL) / count(*), 2) AS missing_pct, count(DISTINCT CASE WHEN "RoadType" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "RoadType" END) AS unique_count FROM demand_train
UNION ALL
SELECT 'demand_train' AS "table", 'NumberofLanes' AS "column", 'string' AS dtype, count_if((CASE WHEN "NumberofLanes" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "NumberofLanes" END) IS NULL) AS missing_count, round_even(100.0 * count_if((CASE WHEN "NumberofLanes" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "NumberofLanes" END) IS NULL) / count(*), 2) AS missing_pct, count(DISTINCT CASE WHEN "NumberofLanes" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "NumberofLanes" END) AS unique_count FROM demand_train
UNION ALL
SELECT 'demand_train' AS "table", 'LargeVehicles' AS "column", 'string' AS dtype, count_if((CASE WHEN "LargeVehicles" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "LargeVehicles" END) IS NULL) AS missing_count, round_even(100.0 * count_if((CASE WHEN "LargeVehicles" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "LargeVehicles" END) IS NULL) / count(*), 2) AS missing_pct, count(DISTINCT CASE WHEN "LargeVehicles" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "LargeVehicles" END) AS unique_count FROM demand_train
UNION ALL
SELECT 'demand_train' AS "table", 'Landmarks' AS "column", 'string' AS dtype, count_if((CASE WHEN "Landmarks" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Landmarks" END) IS NULL) AS missing_count, round_even(100.0 * count_if((CASE WHEN "Landmarks" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Landmarks" END) IS NULL) / count(*), 2) AS missing_pct, count(DISTINCT CASE WHEN "Landmarks" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Landmarks" END) AS unique_count FROM demand_train
UNION ALL
SELECT 'demand_train' AS "table", 'Temperature' AS "column", 'string' AS dtype, count_if((CASE WHEN "Temperature" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Temperature" END) IS NULL) AS missing_count, round_even(100.0 * count_if((CASE WHEN "Temperature" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Temperature" END) IS NULL) / count(*), 2) AS missing_pct, count(DISTINCT CASE WHEN "Temperature" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Temperature" END) AS unique_count FROM demand_train
UNION ALL
SELECT 'demand_train' AS "table", 'Weather' AS "column", 'string' AS dtype, count_if((CASE WHEN "Weather" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Weather" END) IS NULL) AS missing_count, round_even(100.0 * count_if((CASE WHEN "Weather" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Weather" END) IS NULL) / count(*), 2) AS missing_pct, count(DISTINCT CASE WHEN "Weather" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Weather" END) AS unique_count FROM demand_train
UNION ALL
SELECT 'demand_test' AS "table", 'Index' AS "column", 'bigint' AS dtype, count_if(("Index") IS NULL) AS missing_count, round_even(100.0 * count_if(("Index") IS NULL) / count(*), 2) AS missing_pct, count(DISTINCT "Index") AS unique_count FROM demand_test
UNION ALL
SELECT 'demand_test' AS "table", 'geohash' AS "column", 'string' AS dtype, count_if((CASE WHEN "geohash" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "geohash" END) IS NULL) AS missing_count, round_even(100.0 * count_if((CASE WHEN "geohash" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "geohash" END) IS NULL) / count(*), 2) AS missing_pct, count(DISTINCT CASE WHEN "geohash" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "geohash" END) AS unique_count FROM demand_test
UNION ALL
SELECT 'demand_test' AS "table", 'day' AS "column", 'int' AS dtype, count_if(("day") IS NULL) AS missing_count, round_even(100.0 * count_if(("day") IS NULL) / count(*), 2) AS missing_pct, count(DISTINCT "day") AS unique_count FROM demand_test
UNION ALL
SELECT 'demand_test' AS "table", 'timestamp' AS "column", 'string' AS dtype, count_if((CASE WHEN "timestamp" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "timestamp" END) IS NULL) AS missing_count, round_even(100.0 * count_if((CASE WHEN "timestamp" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "timestamp" END) IS NULL) / count(*), 2) AS missing_pct, count(DISTINCT CASE WHEN "timestamp" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "timestamp" END) AS unique_count FROM demand_test
UNION ALL
SELECT 'demand_test' AS "table", 'RoadType' AS "column", 'string' AS dtype, count_if((CASE WHEN "RoadType" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "RoadType" END) IS NULL) AS missing_count, round_even(100.0 * count_if((CASE WHEN "RoadType" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "RoadType" END) IS NULL) / count(*), 2) AS missing_pct, count(DISTINCT CASE WHEN "RoadType" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "RoadType" END) AS unique_count FROM demand_test
UNION ALL
SELECT 'demand_test' AS "table", 'NumberofLanes' AS "column", 'string' AS dtype, count_if((CASE WHEN "NumberofLanes" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "NumberofLanes" END) IS NULL) AS missing_count, round_even(100.0 * count_if((CASE WHEN "NumberofLanes" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "NumberofLanes" END) IS NULL) / count(*), 2) AS missing_pct, count(DISTINCT CASE WHEN "NumberofLanes" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "NumberofLanes" END) AS unique_count FROM demand_test
UNION ALL
SELECT 'demand_test' AS "table", 'LargeVehicles' AS "column", 'string' AS dtype, count_if((CASE WHEN "LargeVehicles" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "LargeVehicles" END) IS NULL) AS missing_count, round_even(100.0 * count_if((CASE WHEN "LargeVehicles" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "LargeVehicles" END) IS NULL) / count(*), 2) AS missing_pct, count(DISTINCT CASE WHEN "LargeVehicles" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "LargeVehicles" END) AS unique_count FROM demand_test
UNION ALL
SELECT 'demand_test' AS "table", 'Landmarks' AS "column", 'string' AS dtype, count_if((CASE WHEN "Landmarks" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Landmarks" END) IS NULL) AS missing_count, round_even(100.0 * count_if((CASE WHEN "Landmarks" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Landmarks" END) IS NULL) / count(*), 2) AS missing_pct, count(DISTINCT CASE WHEN "Landmarks" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Landmarks" END) AS unique_count FROM demand_test
UNION ALL
SELECT 'demand_test' AS "table", 'Temperature' AS "column", 'string' AS dtype, count_if((CASE WHEN "Temperature" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Temperature" END) IS NULL) AS missing_count, round_even(100.0 * count_if((CASE WHEN "Temperature" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Temperature" END) IS NULL) / count(*), 2) AS missing_pct, count(DISTINCT CASE WHEN "Temperature" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Temperature" END) AS unique_count FROM demand_test
UNION ALL
SELECT 'demand_test' AS "table", 'Weather' AS "column", 'string' AS dtype, count_if((CASE WHEN "Weather" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Weather" END) IS NULL) AS missing_count, round_even(100.0 * count_if((CASE WHEN "Weather" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Weather" END) IS NULL) / count(*), 2) AS missing_pct, count(DISTINCT CASE WHEN "Weather" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Weather" END) AS unique_count FROM demand_test
