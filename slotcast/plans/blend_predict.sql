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
)
SELECT "Index", greatest(0.0, least(1.0, w_leafwise * a + w_depthwise * b + w_symmetric * c)) AS blend
FROM p, w
