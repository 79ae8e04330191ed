WITH /*@clean*/ long AS (
    SELECT 'hour' AS "column", CAST(hour AS VARCHAR) AS level, is_train FROM cleaned
    UNION ALL SELECT 'time_index' AS "column", CAST(time_index AS VARCHAR) AS level, is_train FROM cleaned
    UNION ALL SELECT 'RoadType' AS "column", CAST(RoadType AS VARCHAR) AS level, is_train FROM cleaned
    UNION ALL SELECT 'Weather' AS "column", CAST(Weather AS VARCHAR) AS level, is_train FROM cleaned
    UNION ALL SELECT 'NumberofLanes' AS "column", CAST(NumberofLanes AS VARCHAR) AS level, is_train FROM cleaned
    UNION ALL SELECT 'LargeVehicles' AS "column", CAST(LargeVehicles AS VARCHAR) AS level, is_train FROM cleaned
    UNION ALL SELECT 'Landmarks' AS "column", CAST(Landmarks AS VARCHAR) AS level, is_train FROM cleaned
),
n AS (SELECT count_if(is_train) AS ntr, count_if(NOT is_train) AS nte FROM cleaned),
s AS (SELECT "column", level, count_if(is_train) / any_value(n.ntr) AS trs, count_if(NOT is_train) / any_value(n.nte) AS tes,
             abs(CAST(count_if(is_train) AS HUGEINT) * any_value(n.nte) - CAST(count_if(NOT is_train) AS HUGEINT) * any_value(n.ntr)) AS gap
      FROM long CROSS JOIN n WHERE level IS NOT NULL GROUP BY "column", level),
r AS (SELECT *, abs(trs - tes) * 100 AS d,
             row_number() OVER (PARTITION BY "column" ORDER BY gap DESC, level ASC) AS rk FROM s)
SELECT "column", level, round_even(trs * 100, 2) AS train_pct, round_even(tes * 100, 2) AS test_pct,
       round_even(d, 2) AS abs_diff_pct, CAST(rk AS INTEGER) AS "rank"
FROM r WHERE rk <= 15
