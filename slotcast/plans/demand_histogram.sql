WITH /*@clean*/ series AS (
    SELECT 'demand' AS series, demand AS x FROM prep WHERE is_train AND demand IS NOT NULL
    UNION ALL SELECT 'log1p_demand', ln(1 + demand) FROM prep WHERE is_train AND demand IS NOT NULL
    UNION ALL SELECT 'cell_mean', avg(demand) FROM prep WHERE is_train AND demand IS NOT NULL GROUP BY geohash
),
ranges AS (
    SELECT series, min(x) AS lo, max(x) AS hi, count(*) AS n, stddev_samp(x) AS sd,
           CASE WHEN series = 'cell_mean' THEN 50 ELSE 60 END AS k,
           (max(x) - min(x)) / CASE WHEN series = 'cell_mean' THEN 50 ELSE 60 END AS w
    FROM series GROUP BY series
),
grid AS (SELECT series, CAST(b.range AS INTEGER) AS bin, lo, w, k FROM ranges, range(1, 61) b WHERE b.range <= k)
SELECT g.series, g.bin, g.lo + (g.bin - 1) * g.w AS lo_edge, g.lo + g.bin * g.w AS hi_edge, count(s.x) AS "count"
FROM grid g LEFT JOIN series s ON s.series = g.series AND CASE WHEN g.w > 0
    THEN s.x >= g.lo + (g.bin - 1) * g.w AND (s.x < g.lo + g.bin * g.w OR g.bin = g.k) ELSE g.bin = 1 END
GROUP BY g.series, g.bin, g.lo, g.w
