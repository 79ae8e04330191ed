SELECT count(demand) AS "count", avg(demand) AS mean, stddev_samp(demand) AS std, min(demand) AS "min",
       quantile_cont(demand, 0.01) AS p01, quantile_cont(demand, 0.05) AS p05, quantile_cont(demand, 0.25) AS p25,
       quantile_cont(demand, 0.5) AS p50, quantile_cont(demand, 0.75) AS p75, quantile_cont(demand, 0.95) AS p95,
       quantile_cont(demand, 0.99) AS p99, max(demand) AS "max"
FROM demand_train
