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
params AS (SELECT *, sd * pow(n, -0.2) AS h FROM ranges WHERE n >= 2 AND sd > 0),
grid AS (SELECT series, CAST(p.range AS INTEGER) AS point, lo + (p.range - 1) * (hi - lo) / 199 AS t, n, h, w
         FROM params, range(1, 201) p)
SELECT g.series, g.point, g.t,
       sum(exp(-0.5 * ((g.t - s.x) / g.h) * ((g.t - s.x) / g.h)) / sqrt(2 * pi())) / (g.n * g.h) AS density,
       sum(exp(-0.5 * ((g.t - s.x) / g.h) * ((g.t - s.x) / g.h)) / sqrt(2 * pi())) / (g.n * g.h) * g.n * g.w AS scaled
FROM grid g JOIN series s USING (series)
GROUP BY g.series, g.point, g.t, g.n, g.h, g.w
