"""Exploratory statistics of labelled demand: distributions, time profiles,
category effects with bootstrap intervals, locations and correlations.
Each chart of an exploration pass is returned as the table behind it."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotcast.operators.cleaning import (apply_lane_fill, clean_observations,
                                         derive_row_features, fit_global_parameters)
from slotcast.operators.keystats import unpivot_keys
from slotcast.operators.lookup import checkpointed
from slotcast.sources.observations import labelled_only, load_stacked, load_train

HIST_BINS = {"demand": 60, "log1p_demand": 60, "cell_mean": 50}


def _train_keys(spark, data_dir) -> DataFrame:
    return derive_row_features(labelled_only(load_train(spark, data_dir)))


def demand_series(keys: DataFrame) -> DataFrame:
    """series, x: labelled non-null demand, its log1p, and the mean per cell."""
    train = keys.filter(F.col("is_train") & F.col("demand").isNotNull())
    demand = train.select(F.lit("demand").alias("series"), F.col("demand").alias("x"))
    log1p = train.select(F.lit("log1p_demand").alias("series"), F.log1p("demand").alias("x"))
    cells = train.groupBy("geohash").agg(F.avg("demand").alias("x")).select(
        F.lit("cell_mean").alias("series"), "x")
    return demand.unionByName(log1p).unionByName(cells)


def _ranges(series: DataFrame, bins: dict[str, int]) -> DataFrame:
    k = F.create_map(*[x for s, b in bins.items() for x in (F.lit(s), F.lit(b))])
    stats = series.groupBy("series").agg(F.min("x").alias("lo"), F.max("x").alias("hi"),
                                         F.count("x").alias("n"), F.stddev_samp("x").alias("sd"))
    return stats.withColumn("k", k[F.col("series")]).withColumn(
        "w", (F.col("hi") - F.col("lo")) / F.col("k"))


def histogram(series: DataFrame, bins: dict[str, int] = HIST_BINS) -> DataFrame:
    """series, bin, lo_edge, hi_edge, count; equal-width bins, the last closed,
    empty bins kept.  Series ranges are one row per series (broadcast)."""
    ranges = _ranges(series, bins)
    edge = lambda bin: F.col("lo") + bin * F.col("w")
    near = F.least(F.floor((F.col("x") - F.col("lo")) / F.col("w")) + 1, F.col("k"))
    # Division may round a value on an edge into the bin beside its own.
    b = (F.when(~(F.col("w") > 0), F.lit(1))
         .when((near < F.col("k")) & (F.col("x") >= edge(near)), near + 1)
         .when((near > 1) & (F.col("x") < edge(near - 1)), near - 1).otherwise(near).cast("int"))
    counts = (series.join(F.broadcast(ranges), "series").select("series", b.alias("bin"))
              .groupBy("series", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = ranges.select("series", "lo", "w", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("bin"))
    return (grid.join(counts, ["series", "bin"], "left")
            .select("series", "bin", edge(F.col("bin") - 1).alias("lo_edge"), edge(F.col("bin")).alias("hi_edge"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def run_demand_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(demand_series(_train_keys(spark, data_dir)))


def _kernel_sums(points: int):
    """Per-partition function: sums of exp(-z^2 / 2) over the rows of a series at each grid point."""
    import numpy as np
    import pandas as pd

    def run(batches):
        sums = {}
        for pdf in batches:
            for name, part in pdf.groupby("series"):
                lo, hi, h = part[["lo", "hi", "h"]].iloc[0]
                grid = lo + np.arange(points) * (hi - lo) / (points - 1)
                x = part["x"].to_numpy()
                total = sums.setdefault(name, np.zeros(points))
                for start in range(0, len(x), 512):
                    z = (grid[:, None] - x[start:start + 512]) / h
                    total += np.exp(-0.5 * z * z).sum(1)
        yield pd.DataFrame([(name, i + 1, s) for name, total in sums.items() for i, s in enumerate(total)],
                           columns=["series", "point", "s"])
    return run


def kernel_density(series: DataFrame, points: int = 200, bins: dict[str, int] = HIST_BINS) -> DataFrame:
    """Gaussian density on an even grid, bandwidth sd * n^(-1/5), also scaled
    to histogram counts.  Each task sums the kernels of its values per grid
    point with numpy; Spark adds these sums."""
    ranges = _ranges(series, bins).filter((F.col("n") >= 2) & (F.col("sd") > 0)).withColumn(
        "h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    sums = (series.join(F.broadcast(ranges.select("series", "lo", "hi", "h")), "series")
            .mapInPandas(_kernel_sums(points), "series string, point int, s double")
            .groupBy("series", "point").agg(F.sum("s").alias("__s")))
    density = F.col("__s") / math.sqrt(2 * math.pi) / (F.col("n") * F.col("h"))
    return sums.join(F.broadcast(ranges), "series").select(
        "series", "point", (F.col("lo") + (F.col("point") - 1) * (F.col("hi") - F.col("lo")) / F.lit(points - 1)).alias("t"),
        density.alias("density"), (density * F.col("n") * F.col("w")).alias("scaled"))


def run_demand_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return kernel_density(demand_series(_train_keys(spark, data_dir)))


def box_stats(train: DataFrame) -> DataFrame:
    """grp ('all' or the day), n, quartiles, whiskers and outlier count."""
    vals = train.filter(F.col("demand").isNotNull()).select(
        F.explode(F.array(F.lit("all"), F.col("day").cast("string"))).alias("grp"), "demand")
    q = vals.groupBy("grp").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("demand", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("__q"))
    q = q.select("grp", "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                 F.col("__q")[2].alias("q3"))
    fences = q.withColumn("__lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "__hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    # One row per group: broadcast, then a second pass finds whiskers and outliers.
    d = F.col("demand")
    per = vals.join(F.broadcast(fences), "grp").groupBy("grp").agg(
        F.min(F.when(d >= F.col("__lo"), d)).alias("whisker_lo"),
        F.max(F.when(d <= F.col("__hi"), d)).alias("whisker_hi"),
        F.count_if((d < F.col("__lo")) | (d > F.col("__hi"))).alias("outliers"))
    return q.join(per, "grp").select("grp", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi",
                                     "outliers")


def run_demand_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_stats(load_train(spark, data_dir))


def slot_profile(train: DataFrame) -> DataFrame:
    return (train.groupBy("time_index")
            .agg(F.avg("demand").alias("mean"), F.median("demand").alias("median"),
                 F.count("demand").alias("count")))


def run_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return slot_profile(_train_keys(spark, data_dir))


def mean_profile(train: DataFrame, *by: str) -> DataFrame:
    return train.groupBy(*by).agg(F.avg("demand").alias("mean_demand"), F.count("demand").alias("rows"))


def run_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_profile(_train_keys(spark, data_dir), "hour")


def run_day_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_profile(_train_keys(spark, data_dir), "day", "time_index")


EFFECT_COLUMNS = ["RoadType", "Weather", "LargeVehicles", "Landmarks", "NumberofLanes", "is_peak_hour"]


def _effect_wide(spark, data_dir) -> DataFrame:
    keys = derive_row_features(load_stacked(spark, data_dir))
    return apply_lane_fill(keys, fit_global_parameters(keys)).filter("is_train")


def _effect_rows(train: DataFrame) -> DataFrame:
    return unpivot_keys(train, EFFECT_COLUMNS, ["demand"]).withColumnRenamed("value", "level")


def category_effects(long: DataFrame) -> DataFrame:
    per = long.groupBy("column", "level").agg(F.avg("demand").alias("mean_demand"),
                                               F.count("demand").alias("rows"))
    w = Window.partitionBy("column").orderBy(F.desc_nulls_last("mean_demand"), F.asc("level"))
    return per.withColumn("rank", F.row_number().over(w))


def run_category_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_effects(_effect_rows(_effect_wide(spark, data_dir)))


# Shares, in 65,536ths, of Poisson(1) weights of at least 1, 2, ... 8.  They add up to 65,536: the mean weight is 1.
WEIGHT_SHARES = (41427, 17317, 5263, 1244, 240, 39, 5, 1)


def _resample_sums(columns: list[str], resamples: int, seed: int):
    """Per-partition function: Poisson(1) resample weights for every row and
    resample, reduced at once to (column, level, resample) partial sums."""
    import numpy as np
    import pandas as pd

    def run(batches):
        from pyspark import TaskContext
        ctx = TaskContext.get()
        rng = np.random.default_rng([seed, ctx.partitionId() if ctx else 0])
        weight_of = (np.arange(1 << 16)[:, None] < WEIGHT_SHARES).sum(1).astype(np.float32)
        acc = {}
        for pdf in batches:
            pdf = pdf[pdf["demand"].notna()]
            keys, codes = [], []
            for c in columns:
                code, levels = pd.factorize(pdf[c], use_na_sentinel=False)
                codes.append(code + len(keys))
                keys += [(c, None if pd.isna(lv) else str(lv)) for lv in levels]
            demand = pdf["demand"].to_numpy(dtype=np.float64)
            for start in range(0, len(pdf), 512):  # the weights of a block stay in the processor's cache
                x = demand[start:start + 512]
                w = weight_of.take(rng.integers(0, 1 << 16, (len(x), resamples), np.uint16))
                middle = x.mean()
                block = np.stack([code[start:start + 512] for code in codes])
                found, place = np.unique(block, return_inverse=True)
                member = np.zeros((len(found), len(x)), np.float32)
                member[place.reshape(block.shape), np.arange(len(x))] = 1
                # Single precision is enough for the distances from the middle; the sums are kept in double.
                sw = (member @ w).astype(np.float64)
                swx = (member * (x - middle).astype(np.float32)) @ w + middle * sw
                for at, sums in zip(found, np.stack([swx, sw], 1)):
                    acc[keys[at]] = acc[keys[at]] + sums if keys[at] in acc else sums
        rows = [(c, lv, r + 1, float(a[0][r]), float(a[1][r]))
                for (c, lv), a in acc.items() for r in range(resamples)]
        yield pd.DataFrame(rows, columns=["column", "level", "resample", "swx", "sw"])
    return run


def bootstrap_mean_ci(rows: DataFrame, columns: list[str], resamples: int = 1000,
                      seed: int = 42, level: float = 0.95) -> DataFrame:
    """Percentile-bootstrap interval on the mean demand of each (column, level).

    Poisson bootstrap: every row gets an independent Poisson(1) weight in each
    resample, so no group is ever gathered in one place.  Each task turns its
    rows into weighted partial sums per (column, level, resample) with numpy;
    Spark adds the partials and takes percentiles of the resample means.  The
    interval is clipped to the data range and to contain the exact mean."""
    text = rows.select("demand", *[F.col(c).cast("string").alias(c) for c in columns])
    schema = "column string, level string, resample int, swx double, sw double"
    partial = text.mapInPandas(_resample_sums(columns, resamples, seed), schema)
    means = (partial.groupBy("column", "level", "resample")
             .agg(F.sum("swx").alias("swx"), F.sum("sw").alias("sw"))
             .filter(F.col("sw") > 0)
             .select("column", "level", (F.col("swx") / F.col("sw")).alias("__m")))
    a = (1 - level) / 2
    ci = means.groupBy("column", "level").agg(
        F.percentile("__m", F.array(F.lit(a), F.lit(1 - a))).alias("__ci"))
    long = unpivot_keys(rows.filter(F.col("demand").isNotNull()), columns, ["demand"]).withColumnRenamed(
        "value", "level")
    exact = long.groupBy("column", "level").agg(F.avg("demand").alias("mean_demand"),
                                                F.min("demand").alias("__min"),
                                                F.max("demand").alias("__max"))
    out = exact.join(ci, ["column", "level"], "left")
    lo = F.coalesce(F.col("__ci")[0], F.col("mean_demand"))
    hi = F.coalesce(F.col("__ci")[1], F.col("mean_demand"))
    return out.select(
        "column", "level", "mean_demand",
        F.least(F.greatest(lo, F.col("__min")), F.col("mean_demand")).alias("ci_lo"),
        F.greatest(F.least(hi, F.col("__max")), F.col("mean_demand")).alias("ci_hi"))


def run_bootstrap_mean_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    return bootstrap_mean_ci(_effect_wide(spark, data_dir), EFFECT_COLUMNS)


CORRELATION_COLUMNS = [
    "demand", "day", "hour", "minute", "time_index", "total_minutes", "NumberofLanes",
    "Temperature", "temp_capped", "geo_lat", "geo_lon", "large_vehicle_allowed", "has_landmark",
    "is_peak_hour", "is_morning_peak", "is_evening_peak", "is_late_night",
    "lane_vehicle_interaction", "peak_lane_interaction",
]


PAIR_SCHEMA = ", ".join(["col_a string", "col_b string"] + [
    f"{c} double" for c in ("n", "sa", "sb", "saa", "sbb", "sab", "la", "ha", "lb", "hb", "oa", "ob")])


def _pair_moments(columns: list[str]):
    """Per-partition function: for every ordered column pair, the count, sums,
    sums of squares and cross products over rows where both are non-null.
    The sums are those of the distances from an origin (oa, ob) near the values."""
    import numpy as np
    import pandas as pd

    def run(batches):
        k = len(columns)
        n = np.zeros((k, k)); sa = np.zeros((k, k)); saa = np.zeros((k, k)); sab = np.zeros((k, k))
        low = np.full((k, k), np.inf); high = np.full((k, k), -np.inf)
        origin = np.full(k, np.nan)
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=np.float64)
            present = ~np.isnan(x)
            below, above = np.where(present, x, np.inf), np.where(present, x, -np.inf)
            least, most = below.min(axis=0, initial=np.inf), above.max(axis=0, initial=-np.inf)
            origin = np.where(np.isnan(origin) & np.isfinite(least), least, origin)
            m = present.astype(np.float64)
            u = np.where(present, x - origin, 0.0)
            n += m.T @ m
            sa += u.T @ m          # sa[i, j]  = sum of column i where j is also present
            saa += (u * u).T @ m
            sab += u.T @ u
            for j in range(k):     # low[i, j] = least of column i where j is also present
                both = present[:, j]
                if not both.all():
                    least_j, most_j = below[both].min(axis=0, initial=np.inf), above[both].max(axis=0, initial=-np.inf)
                else:
                    least_j, most_j = least, most
                low[:, j] = np.minimum(low[:, j], least_j)
                high[:, j] = np.maximum(high[:, j], most_j)
        rows = [(columns[i], columns[j], float(n[i, j]), float(sa[i, j]), float(sa[j, i]),
                 float(saa[i, j]), float(saa[j, i]), float(sab[i, j]), low[i, j], high[i, j], low[j, i], high[j, i],
                 origin[i], origin[j])
                for i in range(k) for j in range(k)]
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in PAIR_SCHEMA.split(", ")])
    return run


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """col_a, col_b, r, n: pairwise-complete Pearson correlation of every
    ordered pair (NULL for zero variance or fewer than 2 rows).

    One pass: each task forms the pairwise moment matrices of its rows with
    numpy, Spark adds them (k*k rows per task).  Moments are taken from an origin
    near the values, so large offsets do not cost precision, and moved to the
    pair's common origin before they are added; a column that is constant on a
    pair's rows is told by its least and greatest value there."""
    pair = Window.partitionBy("col_a", "col_b")
    parts = (df.select(*[F.col(c).cast("double").alias(c) for c in columns])
             .mapInPandas(_pair_moments(columns), PAIR_SCHEMA)
             .withColumns({"da": F.coalesce(F.col("oa") - F.min("oa").over(pair), F.lit(0.0)),
                           "db": F.coalesce(F.col("ob") - F.min("ob").over(pair), F.lit(0.0))}))
    c = {name: F.col(name) for name in parts.columns}
    moved = {"n": c["n"], "sa": c["sa"] + c["n"] * c["da"], "sb": c["sb"] + c["n"] * c["db"],
             "saa": c["saa"] + c["da"] * (2 * c["sa"] + c["n"] * c["da"]),
             "sbb": c["sbb"] + c["db"] * (2 * c["sb"] + c["n"] * c["db"]),
             "sab": c["sab"] + c["da"] * c["sb"] + c["db"] * c["sa"] + c["n"] * c["da"] * c["db"]}
    sums = parts.groupBy("col_a", "col_b").agg(
        *[F.sum(v).alias(name) for name, v in moved.items()],
        *[F.min(name).alias(name) for name in ["la", "lb"]], *[F.max(name).alias(name) for name in ["ha", "hb"]])
    n = F.col("n")
    sxy = F.col("sab") - F.col("sa") * F.col("sb") / n
    sxx = F.col("saa") - F.col("sa") * F.col("sa") / n
    syy = F.col("sbb") - F.col("sb") * F.col("sb") / n
    r = F.when((n >= 2) & (F.col("la") < F.col("ha")) & (F.col("lb") < F.col("hb")) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    return sums.select("col_a", "col_b", F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias("r"),
                       n.cast("long").alias("n"))


def run_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_observations(load_stacked(spark, data_dir)).filter("is_train")
    return correlation_matrix(clean, CORRELATION_COLUMNS)


def audit_and_explore_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole audit and exploration pass and write each report as a
    table below `out_dir`; returns one row per report: report, rows, path.

    Reports on cleaned observations share one cleaned table."""
    from slotcast.config import new_run_dir
    from slotcast.plans import audit
    from slotcast.sources.sinks import write_table
    out_dir = out_dir or new_run_dir(spark, "audit-explore")
    clean = checkpointed(clean_observations(load_stacked(spark, data_dir)), "clean-observations")
    train = clean.filter("is_train")
    raw = lambda job: lambda: job(spark, data_dir)
    reports = {
        "column_profile": raw(audit.run_column_profile),
        "duplicate_audit": raw(audit.run_duplicate_audit),
        "target_describe": raw(audit.run_target_describe),
        "target_validity": raw(audit.run_target_validity),
        "unseen_test_cells": raw(audit.run_unseen_test_cells),
        "category_share_compare": raw(audit.run_category_share_compare),
        "residual_missing": lambda: audit.residual_missing(clean),
        "demand_histogram": lambda: histogram(demand_series(train)),
        "demand_kernel_density": lambda: kernel_density(demand_series(train)),
        "demand_box_stats": raw(run_demand_box_stats),
        "slot_profile": lambda: slot_profile(train),
        "hourly_profile": lambda: mean_profile(train, "hour"),
        "day_slot_profile": lambda: mean_profile(train, "day", "time_index"),
        "category_effects": lambda: category_effects(_effect_rows(train)),
        "bootstrap_mean_ci": lambda: bootstrap_mean_ci(train, EFFECT_COLUMNS),
        "location_summary": lambda: audit.location_summary(clean),
        "correlation_matrix": lambda: correlation_matrix(train, CORRELATION_COLUMNS),
        "distribution_drift": lambda: audit.distribution_drift(clean),
        "unseen_category_levels": lambda: audit.unseen_category_levels(clean),
    }
    index = []
    for name, job in reports.items():
        path = write_table(job(), f"{out_dir}/{name}")
        index.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "report string, rows long, path string")


def run_audit_and_explore_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_and_explore_report(spark, data_dir)
