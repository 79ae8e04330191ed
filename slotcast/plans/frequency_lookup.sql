WITH /*@clean*/ n AS (SELECT count(*) AS n FROM prep),
long AS (
    SELECT 'geohash' AS "column", geohash AS value FROM prep
    UNION ALL SELECT 'geohash_prefix_4', geohash_prefix_4 FROM prep
    UNION ALL SELECT 'geohash_prefix_5', geohash_prefix_5 FROM prep
    UNION ALL SELECT 'road_weather', road_weather FROM prep
)
SELECT "column", value, count(*) AS "rows", count(*) / any_value(n.n) AS freq
FROM long CROSS JOIN n GROUP BY "column", value
