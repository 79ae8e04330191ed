WITH /*@clean*/ tr AS (SELECT * FROM prep WHERE is_train),
g AS (SELECT avg(demand) AS g FROM tr),
f AS (
    SELECT obs_id, received_at, CASE WHEN geohash IS NULL OR geohash IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 'nan' ELSE geohash END AS gk
    FROM demand_feed
)
SELECT f.obs_id, f.received_at,
    (SELECT (coalesce(sum(t.demand), 0) + 30 * (SELECT g FROM g)) / (count(t.demand) + 30) FROM tr t WHERE t.geohash = f.gk) AS geohash_target_mean,
    (SELECT (coalesce(sum(t.demand), 0) + 30 * (SELECT g FROM g)) / (count(t.demand) + 30) FROM tr t WHERE t.geohash_prefix_4 = substr(f.gk, 1, 4)) AS geohash_prefix_4_target_mean,
    (SELECT (coalesce(sum(t.demand), 0) + 30 * (SELECT g FROM g)) / (count(t.demand) + 30) FROM tr t WHERE t.geohash_prefix_5 = substr(f.gk, 1, 5)) AS geohash_prefix_5_target_mean
FROM f
