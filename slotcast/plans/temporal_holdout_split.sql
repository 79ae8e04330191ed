SELECT "Index", "day", demand, CASE WHEN "day" = 48 THEN 'fit' ELSE 'valid' END AS split
FROM demand_train WHERE "day" IN (48, 49)
