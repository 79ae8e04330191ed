WITH /*@clean*/ tr AS (SELECT * FROM prep WHERE is_train),
g AS (SELECT avg(demand) AS g FROM tr)
SELECT r."Index", r."day",
    (SELECT (coalesce(sum(t.demand), 0) + 30 * (SELECT g FROM g)) / (count(t.demand) + 30) FROM tr t WHERE t.geohash = r.geohash AND t."day" < r."day") AS geohash_target_mean,
    (SELECT (coalesce(sum(t.demand), 0) + 30 * (SELECT g FROM g)) / (count(t.demand) + 30) FROM tr t WHERE t.geohash_prefix_4 = r.geohash_prefix_4 AND t."day" < r."day") AS geohash_prefix_4_target_mean,
    (SELECT (coalesce(sum(t.demand), 0) + 30 * (SELECT g FROM g)) / (count(t.demand) + 30) FROM tr t WHERE t.geohash_prefix_5 = r.geohash_prefix_5 AND t."day" < r."day") AS geohash_prefix_5_target_mean,
    (SELECT (coalesce(sum(t.demand), 0) + 30 * (SELECT g FROM g)) / (count(t.demand) + 30) FROM tr t WHERE t.RoadType = r.RoadType AND t."day" < r."day") AS RoadType_target_mean,
    (SELECT (coalesce(sum(t.demand), 0) + 30 * (SELECT g FROM g)) / (count(t.demand) + 30) FROM tr t WHERE t.Weather = r.Weather AND t."day" < r."day") AS Weather_target_mean,
    (SELECT (coalesce(sum(t.demand), 0) + 30 * (SELECT g FROM g)) / (count(t.demand) + 30) FROM tr t WHERE t.road_weather = r.road_weather AND t."day" < r."day") AS road_weather_target_mean
FROM tr r CROSS JOIN g
