SELECT * FROM demand_train ORDER BY "Index" LIMIT 5
