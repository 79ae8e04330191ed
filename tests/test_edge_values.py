"""Published geohash test vectors and slot-text edge cases."""

import pytest

from slotcast.functions.geohash import decode_columns
from slotcast.functions.text import na_to_null
from slotcast.functions.timeofday import time_of_day_columns
from slotcast.schema import TRAIN_SCHEMA
from slotcast.sources.observations import _read

GEOHASH = [
    ("ezs42", 42.60498046875, -5.60302734375),
    ("EZS42", 42.60498046875, -5.60302734375),
    ("u4pruydqqvj", 57.64911063015461, 10.407439693808556),
    ("qp02z1", -5.48492431640625, 90.6646728515625),
    ("0", -67.5, -157.5),
    ("z", 67.5, 157.5),
    ("nan", None, None),
    ("sz3kp7 ", None, None),
    ("s0qfua", None, None),
]


def test_geohash_vectors(spark):
    df = spark.createDataFrame([(g,) for g, _, _ in GEOHASH], "g string")
    lat, lon = decode_columns("g")
    got = {r["g"]: (r["lat"], r["lon"]) for r in df.select("g", lat.alias("lat"), lon.alias("lon")).collect()}
    for g, la, lo in GEOHASH:
        assert got[g] == (la, lo), g


def test_long_keys_use_the_same_centre(spark):
    # Longer than 12 characters: the bit-by-bit path; its 11-character prefix
    # cell must contain the result.
    df = spark.createDataFrame([("u4pruydqqvjbcdefg",)], "g string")
    lat, lon = decode_columns("g")
    r = df.select(lat.alias("lat"), lon.alias("lon")).first()
    assert r["lat"] == pytest.approx(57.64911063015461, abs=1e-6)
    assert r["lon"] == pytest.approx(10.407439693808556, abs=1e-6)


TIMES = [
    ("0:0", 0, 0, 0, 0, (0, 0, 1, 0)),
    ("6:14", 6, 14, 24, 0, (0, 0, 0, 0)),
    ("10:45", 10, 45, 43, 0, (1, 0, 0, 1)),
    ("19:59:30", 19, 59, 79, 0, (0, 1, 0, 1)),
    ("23:45", 23, 45, 95, 0, (0, 0, 0, 0)),
    ("25:99", 25, 99, 106, 0, (0, 0, 0, 0)),
    ("7", 7, 0, 28, 1, (1, 0, 0, 1)),
    ("x:30", 0, 30, 2, 1, (0, 0, 1, 0)),
    (None, 0, 0, 0, 1, (0, 0, 1, 0)),
    ("NA", 0, 0, 0, 1, (0, 0, 1, 0)),
    ("07:15", 7, 15, 29, 0, (1, 0, 0, 1)),
    ("7.5:0", 7, 0, 28, 0, (1, 0, 0, 1)),
]


def test_time_of_day(spark):
    df = spark.createDataFrame([(t,) for t, *_ in TIMES], "t string")
    cols = time_of_day_columns(na_to_null("t"))
    rows = df.select("t", *[v.alias(k) for k, v in cols.items()]).collect()
    got = {r["t"]: r for r in rows}
    for t, h, m, ti, bad, flags in TIMES:
        r = got[t]
        assert (r["hour"], r["minute"], r["time_index"], r["timestamp_invalid"]) == (h, m, ti, bad), t
        assert (r["is_morning_peak"], r["is_evening_peak"], r["is_late_night"], r["is_peak_hour"]) == flags, t


def test_trailing_newlines_and_huge_parts(spark):
    from slotcast.functions.geohash import decode_columns
    from slotcast.functions.text import parse_decimal
    from slotcast.functions.timeofday import time_of_day_columns
    df = spark.createDataFrame([("sz3kp7\n", "3\n", "1705312800")], "g string, n string, t string")
    lat, lon = decode_columns("g")
    times = time_of_day_columns("t")
    row = df.select(lat.alias("lat"), parse_decimal("n").alias("n"), times["hour"].alias("h"), times["timestamp_invalid"].alias("bad")).first()
    assert tuple(row) == (None, None, 0, 1)


def test_slots_do_not_follow_the_session_time_zone(spark):
    from slotcast.functions.timeofday import strict_slot_start
    df = spark.createDataFrame([(1, "7:15")], "day int, t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(strict_slot_start("day", "t").cast("long")).first()[0] == 1704067200 + 7 * 3600 + 15 * 60
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_csv_with_doubled_quotes(spark, tmp_path):
    from slotcast.schema import TRAIN_SCHEMA
    from slotcast.sources.observations import _read
    names = [f.name for f in TRAIN_SCHEMA.fields]
    values = {"Index": "7", "RoadType": '"the ""old"" road, north"', "Weather": "Sunny"}
    (tmp_path / "train.csv").write_text(",".join(names) + "\n" + ",".join(values.get(n, "") for n in names) + "\n")
    row = _read(spark, str(tmp_path / "train.csv"), TRAIN_SCHEMA, "csv").first()
    assert (row.Index, row.RoadType, row.Weather) == (7, 'the "old" road, north', "Sunny")


def test_shares_round_half_to_even_once(spark):
    from slotcast.plans.audit import category_share_compare
    df = spark.range(3360).selectExpr("true as is_train", "if(id < 483, 'a', 'b') as RoadType")
    assert {r.level: r.train_pct for r in category_share_compare(df, ["RoadType"]).collect()}["a"] == 14.38


def test_no_correlation_where_a_column_is_constant_on_the_pair(spark):
    from slotcast.plans.explore import correlation_matrix
    df = spark.createDataFrame([(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (0.7, None), (0.0, None)], "a double, b double")
    found = {(r.col_a, r.col_b): r.r for r in correlation_matrix(df, ["a", "b"]).collect()}
    assert found["a", "b"] is None and found["b", "a"] is None and abs(found["a", "a"] - 1) < 1e-9
