WITH RECURSIVE sizes AS (SELECT "day", count(*) AS "rows" FROM demand_train GROUP BY "day"),
ordered AS (SELECT "day", "rows", row_number() OVER (ORDER BY "rows" DESC, "day") AS rn FROM sizes),
k AS (SELECT least(5, count(*)) AS k FROM sizes),
greedy(rn, "day", fold, "rows", loads) AS (
    SELECT 0, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), list_transform(range(k), lambda x: CAST(0 AS BIGINT)) FROM k
    UNION ALL
    SELECT o.rn, o."day", CAST(list_position(g.loads, list_min(g.loads)) - 1 AS INTEGER), o."rows",
           list_transform(range(len(g.loads)), lambda i: g.loads[i + 1] + CASE WHEN i = list_position(g.loads, list_min(g.loads)) - 1 THEN o."rows" ELSE 0 END)
    FROM greedy g JOIN ordered o ON o.rn = g.rn + 1
),
day_folds AS (SELECT "day", fold, "rows" FROM greedy, k WHERE rn > 0 AND k.k >= 2)
SELECT "day", fold, "rows" FROM day_folds
