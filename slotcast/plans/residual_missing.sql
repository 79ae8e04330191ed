WITH /*@clean*/ counts AS (
    SELECT 'demand_train' AS "table", 'timestamp' AS "column", count_if("timestamp" IS NULL) AS nulls FROM cleaned WHERE is_train
    UNION ALL SELECT 'demand_train', 'demand', count_if(demand IS NULL) FROM cleaned WHERE is_train
    UNION ALL SELECT 'demand_train', 'geo_lat', count_if(geo_lat IS NULL) FROM cleaned WHERE is_train
    UNION ALL SELECT 'demand_train', 'geo_lon', count_if(geo_lon IS NULL) FROM cleaned WHERE is_train
    UNION ALL SELECT 'demand_test', 'timestamp', count_if("timestamp" IS NULL) FROM cleaned WHERE NOT is_train
    UNION ALL SELECT 'demand_test', 'geo_lat', count_if(geo_lat IS NULL) FROM cleaned WHERE NOT is_train
    UNION ALL SELECT 'demand_test', 'geo_lon', count_if(geo_lon IS NULL) FROM cleaned WHERE NOT is_train
)
SELECT "table", "column", nulls, CAST(row_number() OVER (PARTITION BY "table" ORDER BY nulls DESC, "column") AS INTEGER) AS "rank"
FROM counts
