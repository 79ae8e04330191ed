WITH v AS (
    SELECT 'all' AS grp, demand FROM demand_train WHERE demand IS NOT NULL
    UNION ALL SELECT CAST("day" AS VARCHAR), demand FROM demand_train WHERE demand IS NOT NULL
),
q AS (SELECT grp, count(*) AS n, quantile_cont(demand, 0.25) AS q1, quantile_cont(demand, 0.5) AS median,
             quantile_cont(demand, 0.75) AS q3 FROM v GROUP BY grp),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
w AS (SELECT f.grp, min(CASE WHEN v.demand >= f.lo THEN v.demand END) AS whisker_lo,
             max(CASE WHEN v.demand <= f.hi THEN v.demand END) AS whisker_hi
      FROM v JOIN f USING (grp) GROUP BY f.grp)
SELECT f.grp, f.n, f.q1, f.median, f.q3, w.whisker_lo, w.whisker_hi,
       (SELECT count(*) FROM v WHERE v.grp = f.grp AND (v.demand < w.whisker_lo OR v.demand > w.whisker_hi)) AS outliers
FROM f JOIN w USING (grp)
