WITH /*@clean*/ x AS (SELECT 1)
SELECT is_train, "Index", Temperature, temp_source FROM cleaned
