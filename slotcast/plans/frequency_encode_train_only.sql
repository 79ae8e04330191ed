WITH /*@clean*/ n AS (SELECT count(*) AS n FROM prep WHERE is_train)
SELECT p.is_train, p."Index",
       coalesce((SELECT count(*) FROM prep t WHERE t.is_train AND t.geohash = p.geohash), 0) / n.n AS geohash_freq,
       coalesce((SELECT count(*) FROM prep t WHERE t.is_train AND t.geohash_prefix_4 = p.geohash_prefix_4), 0) / n.n AS geohash_prefix_4_freq,
       coalesce((SELECT count(*) FROM prep t WHERE t.is_train AND t.geohash_prefix_5 = p.geohash_prefix_5), 0) / n.n AS geohash_prefix_5_freq,
       coalesce((SELECT count(*) FROM prep t WHERE t.is_train AND t.road_weather = p.road_weather), 0) / n.n AS road_weather_freq
FROM prep p CROSS JOIN n
