WITH /*@clean*/ t AS (SELECT * FROM prep WHERE is_train)
SELECT "day", time_index, avg(demand) AS mean_demand, count(demand) AS "rows" FROM t GROUP BY "day", time_index
