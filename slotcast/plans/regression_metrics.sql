WITH p AS (
    SELECT demand AS y, greatest(0.0, least(1.0, score_leafwise)) AS p_leafwise,
           greatest(0.0, least(1.0, score_depthwise)) AS p_depthwise,
           greatest(0.0, least(1.0, score_symmetric)) AS p_symmetric
    FROM holdout_scores
),
ybar AS (SELECT avg(y) AS m FROM p),
long AS (
    SELECT 'leafwise' AS model, y, p_leafwise AS pred FROM p
    UNION ALL SELECT 'depthwise', y, p_depthwise FROM p
    UNION ALL SELECT 'symmetric', y, p_symmetric FROM p
)
SELECT model, count(*) AS n, sqrt(avg((y - pred) * (y - pred))) AS rmse, avg(abs(y - pred)) AS mae,
       CASE WHEN min(y) < max(y)
            THEN 1 - sum((y - pred) ^ 2) / sum((y - (SELECT m FROM ybar)) ^ 2)
            WHEN sum((y - pred) ^ 2) = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM long GROUP BY model
