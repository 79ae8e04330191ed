SELECT count(*) AS "rows", count_if(demand IS NULL) AS missing, count_if(demand < 0) AS below_zero,
       count_if(demand > 1) AS above_one, count_if(demand IS NULL) + count_if(demand < 0) + count_if(demand > 1) AS invalid
FROM demand_train
