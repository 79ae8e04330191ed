WITH /*@clean*/ tr AS (SELECT * FROM prep WHERE is_train),
g AS (SELECT avg(demand) AS g FROM tr)
SELECT p."Index",
    (SELECT (coalesce(sum(t.demand), 0) + 30 * (SELECT g FROM g)) / (count(t.demand) + 30) FROM tr t WHERE t.geohash = p.geohash) AS geohash_target_mean,
    (SELECT (coalesce(sum(t.demand), 0) + 30 * (SELECT g FROM g)) / (count(t.demand) + 30) FROM tr t WHERE t.geohash_prefix_4 = p.geohash_prefix_4) AS geohash_prefix_4_target_mean,
    (SELECT (coalesce(sum(t.demand), 0) + 30 * (SELECT g FROM g)) / (count(t.demand) + 30) FROM tr t WHERE t.geohash_prefix_5 = p.geohash_prefix_5) AS geohash_prefix_5_target_mean,
    (SELECT (coalesce(sum(t.demand), 0) + 30 * (SELECT g FROM g)) / (count(t.demand) + 30) FROM tr t WHERE t.RoadType = p.RoadType) AS RoadType_target_mean,
    (SELECT (coalesce(sum(t.demand), 0) + 30 * (SELECT g FROM g)) / (count(t.demand) + 30) FROM tr t WHERE t.Weather = p.Weather) AS Weather_target_mean,
    (SELECT (coalesce(sum(t.demand), 0) + 30 * (SELECT g FROM g)) / (count(t.demand) + 30) FROM tr t WHERE t.road_weather = p.road_weather) AS road_weather_target_mean
FROM prep p CROSS JOIN g WHERE NOT p.is_train
