"""Comparison of a Spark job's result with DuckDB SQL over the same tables."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["demand_train", "demand_test", "demand_feed", "feed_conditions", "holdout_scores", "holdout_rows"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, pd.Timestamp) or hasattr(v, "tzinfo"):
        t = pd.Timestamp(v)
        if pd.isna(t):
            return None
        return (t.tz_convert(None) if t.tzinfo is not None else t).isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if pd.isna(v):
        return None
    return v


def rows_of(df: pd.DataFrame, columns, digits: int = 9):
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, digits: int = 6, rel: float = 1e-9):
    """Same columns, row count and values (floats within `rel`), in any order."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, data_dir)
    cols = list(got.columns)
    assert [c.lower() for c in cols] == [c.lower() for c in want.columns], (cols, list(want.columns))
    want.columns = cols
    assert len(got) == len(want), (len(got), len(want))
    g, w = rows_of(got, cols, digits), rows_of(want, cols, digits)
    exact_g, exact_w = rows_of(got, cols, 15), rows_of(want, cols, 15)
    for a, b in zip(g, w):
        assert a == b, (a, b)
    for a, b in zip(exact_g, exact_w):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), (a, b)
