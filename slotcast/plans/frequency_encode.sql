WITH /*@clean*/ x AS (SELECT 1)
SELECT is_train, "Index",
       count(*) OVER (PARTITION BY geohash) / count(*) OVER () AS geohash_freq,
       count(*) OVER (PARTITION BY geohash_prefix_4) / count(*) OVER () AS geohash_prefix_4_freq,
       count(*) OVER (PARTITION BY geohash_prefix_5) / count(*) OVER () AS geohash_prefix_5_freq,
       count(*) OVER (PARTITION BY road_weather) / count(*) OVER () AS road_weather_freq
FROM prep
