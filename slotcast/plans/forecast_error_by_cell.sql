WITH p AS (
    SELECT "Index", demand AS y, greatest(0.0, least(1.0, score_leafwise)) AS a,
           greatest(0.0, least(1.0, score_depthwise)) AS b,
           greatest(0.0, least(1.0, score_symmetric)) AS c
    FROM holdout_scores
),
grid AS (
    SELECT i.range AS i, j.range AS j FROM range(0, 51) i, range(0, 51) j WHERE i.range + j.range <= 50
),
scored AS (
    SELECT i, j, sqrt(avg((y - greatest(0.0, least(1.0, i / 50.0 * a + j / 50.0 * b + (50 - i - j) / 50.0 * c))) ^ 2)) AS rmse
    FROM grid, p GROUP BY i, j
),
best AS (SELECT min(rmse) AS m FROM scored),
w AS (
    SELECT i / 50.0 AS w_leafwise, j / 50.0 AS w_depthwise, (50 - i - j) / 50.0 AS w_symmetric, rmse
    FROM scored, best WHERE rmse <= best.m * (1 + 1e-12) ORDER BY i, j LIMIT 1
),
f AS (
    SELECT "Index", y, greatest(0.0, least(1.0, w_leafwise * a + w_depthwise * b + w_symmetric * c)) AS p FROM p, w
),
na(tok) AS (
    VALUES (''), ('NA'), ('N/A'), ('n/a'), ('NULL'), ('null'), ('None'), ('NaN'), ('nan'),
           ('-NaN'), ('-nan'), ('<NA>'), ('#NA'), ('#N/A'), ('#N/A N/A'), ('1.#IND'),
           ('-1.#IND'), ('1.#QNAN'), ('-1.#QNAN')
),
placed AS (
    SELECT y, p, CASE WHEN geohash IS NULL OR geohash IN (SELECT tok FROM na) THEN 'nan' ELSE geohash END AS cell,
           string_split("timestamp", ':')[1] AS h, string_split("timestamp", ':')[2] AS m
    FROM f LEFT JOIN holdout_rows USING ("Index")
),
keyed AS (
    SELECT 'cell' AS level, cell AS key, y, p FROM placed
    UNION ALL
    SELECT 'slot', CAST(CAST(
               4 * CASE WHEN regexp_full_match(h, '[+-]?[0-9]+(\.[0-9]+)?') THEN trunc(CAST(h AS DOUBLE)) ELSE 0 END
               + floor(CASE WHEN regexp_full_match(m, '[+-]?[0-9]+(\.[0-9]+)?') THEN trunc(CAST(m AS DOUBLE)) ELSE 0 END / 15)
           AS INTEGER) AS VARCHAR), y, p FROM placed
)
SELECT level, key, count(*) AS "rows", avg(y) AS mean_demand, avg(p - y) AS bias, avg(abs(p - y)) AS mae, sqrt(avg((p - y) ^ 2)) AS rmse
FROM keyed GROUP BY level, key
