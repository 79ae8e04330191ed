WITH /*@clean*/ t AS (SELECT "day" AS d, geohash AS g, time_index AS s, demand AS y FROM prep WHERE is_train AND demand IS NOT NULL),
k AS (SELECT DISTINCT d, g, s FROM t),
f AS (
    SELECT k.d, k.g, k.s,
           (SELECT avg(y) FROM t WHERE t.d < k.d AND t.g = k.g AND t.s = k.s) AS own,
           (SELECT avg(y) FROM t WHERE t.d < k.d AND t.g = k.g) AS cell,
           (SELECT avg(y) FROM t WHERE t.d < k.d AND t.s = k.s) AS slot,
           (SELECT avg(y) FROM t WHERE t.d < k.d) AS every
    FROM k
),
e AS (
    SELECT t.d, y, own, greatest(0.0, least(1.0, coalesce(own, cell, slot, every))) AS p, avg(y) OVER (PARTITION BY t.d) AS m
    FROM t JOIN f ON t.d = f.d AND t.g = f.g AND t.s = f.s WHERE every IS NOT NULL
)
SELECT d AS "day", count(*) AS "rows", count(own) AS own_slot_rows, sqrt(avg((y - p) ^ 2)) AS rmse, avg(abs(y - p)) AS mae,
       CASE WHEN min(y) < max(y) THEN 1 - sum((y - p) ^ 2) / sum((y - m) ^ 2) WHEN sum((y - p) ^ 2) = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM e GROUP BY d
