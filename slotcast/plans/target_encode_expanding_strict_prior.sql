WITH /*@clean*/ tr AS (SELECT * FROM prep WHERE is_train),
rg AS (SELECT r.*, (SELECT avg(t.demand) FROM tr t WHERE t."day" < r."day") AS gd FROM tr r)
SELECT r."Index", r."day",
    CASE WHEN r.gd IS NOT NULL THEN (SELECT (coalesce(sum(t.demand), 0) + 30 * r.gd) / (count(t.demand) + 30) FROM tr t WHERE t.geohash = r.geohash AND t."day" < r."day") END AS geohash_target_mean,
    CASE WHEN r.gd IS NOT NULL THEN (SELECT (coalesce(sum(t.demand), 0) + 30 * r.gd) / (count(t.demand) + 30) FROM tr t WHERE t.geohash_prefix_4 = r.geohash_prefix_4 AND t."day" < r."day") END AS geohash_prefix_4_target_mean,
    CASE WHEN r.gd IS NOT NULL THEN (SELECT (coalesce(sum(t.demand), 0) + 30 * r.gd) / (count(t.demand) + 30) FROM tr t WHERE t.geohash_prefix_5 = r.geohash_prefix_5 AND t."day" < r."day") END AS geohash_prefix_5_target_mean,
    CASE WHEN r.gd IS NOT NULL THEN (SELECT (coalesce(sum(t.demand), 0) + 30 * r.gd) / (count(t.demand) + 30) FROM tr t WHERE t.RoadType = r.RoadType AND t."day" < r."day") END AS RoadType_target_mean,
    CASE WHEN r.gd IS NOT NULL THEN (SELECT (coalesce(sum(t.demand), 0) + 30 * r.gd) / (count(t.demand) + 30) FROM tr t WHERE t.Weather = r.Weather AND t."day" < r."day") END AS Weather_target_mean,
    CASE WHEN r.gd IS NOT NULL THEN (SELECT (coalesce(sum(t.demand), 0) + 30 * r.gd) / (count(t.demand) + 30) FROM tr t WHERE t.road_weather = r.road_weather AND t."day" < r."day") END AS road_weather_target_mean
FROM rg r
