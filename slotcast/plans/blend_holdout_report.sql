WITH p AS (
    SELECT "Index", demand AS y, greatest(0.0, least(1.0, score_leafwise)) AS a,
           greatest(0.0, least(1.0, score_depthwise)) AS b,
           greatest(0.0, least(1.0, score_symmetric)) AS c
    FROM holdout_scores
),
grid AS (
    SELECT i.range AS i, j.range AS j FROM range(0, 51) i, range(0, 51) j WHERE i.range + j.range <= 50
),
scored AS (
    SELECT i, j, sqrt(avg((y - greatest(0.0, least(1.0, i / 50.0 * a + j / 50.0 * b + (50 - i - j) / 50.0 * c))) ^ 2)) AS rmse
    FROM grid, p GROUP BY i, j
),
best AS (SELECT min(rmse) AS m FROM scored),
w AS (
    SELECT i / 50.0 AS w_leafwise, j / 50.0 AS w_depthwise, (50 - i - j) / 50.0 AS w_symmetric, rmse
    FROM scored, best WHERE rmse <= best.m * (1 + 1e-12) ORDER BY i, j LIMIT 1
),
bl AS (SELECT y, a, b, c, greatest(0.0, least(1.0, w_leafwise * a + w_depthwise * b + w_symmetric * c)) AS d FROM p, w),
ybar AS (SELECT avg(y) AS m FROM p),
long AS (
    SELECT 'leafwise' AS model, y, a AS pred, 1.0 AS w_leafwise, 0.0 AS w_depthwise, 0.0 AS w_symmetric FROM bl
    UNION ALL SELECT 'depthwise', y, b, 0.0, 1.0, 0.0 FROM bl
    UNION ALL SELECT 'symmetric', y, c, 0.0, 0.0, 1.0 FROM bl
    UNION ALL SELECT 'blend', y, d, w.w_leafwise, w.w_depthwise, w.w_symmetric FROM bl, w
)
SELECT model, count(*) AS n, sqrt(avg((y - pred) ^ 2)) AS rmse, avg(abs(y - pred)) AS mae,
       CASE WHEN min(y) < max(y)
            THEN 1 - sum((y - pred) ^ 2) / sum((y - (SELECT m FROM ybar)) ^ 2)
            WHEN sum((y - pred) ^ 2) = 0 THEN 1.0 ELSE 0.0 END AS r2,
       any_value(w_leafwise) AS w_leafwise, any_value(w_depthwise) AS w_depthwise,
       any_value(w_symmetric) AS w_symmetric
FROM long GROUP BY model
