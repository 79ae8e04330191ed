WITH /*@clean*/ t AS (SELECT * FROM prep WHERE is_train)
SELECT time_index, avg(demand) AS mean, median(demand) AS median, count(demand) AS "count" FROM t GROUP BY time_index
