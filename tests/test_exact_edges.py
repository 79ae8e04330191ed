"""Ties, bin edges and constant targets that binary fractions blur, worked out by hand."""

from slotcast.plans import audit, explore


def test_equal_share_differences_are_ties(spark):
    # Seven rows a side: a stands in 3 and 2, b in 2 and 1, c in 2 and 4.
    rows = [(level, True) for level in "aaabbcc"] + [(level, False) for level in "aabcccc"]
    got = audit.distribution_drift(spark.createDataFrame(rows, "Weather string, is_train boolean"), ["Weather"])
    assert [r.level for r in got.orderBy("rank").collect()] == ["c", "a", "b"]


def test_a_side_without_rows_has_no_shares(spark):
    rows = [(level, True) for level in "abb"]
    got = audit.distribution_drift(spark.createDataFrame(rows, "Weather string, is_train boolean"), ["Weather"])
    assert [(r.level, r.test_pct, r.abs_diff_pct) for r in got.orderBy("rank").collect()] == [("b", 0.0, 66.67), ("a", 0.0, 33.33)]


def test_values_on_an_edge_open_their_bin(spark):
    series = spark.createDataFrame([("demand", i / 100) for i in range(61)], "series string, x double")
    rows = explore.histogram(series, {"demand": 60}).collect()
    for r in rows:
        inside = [i for i in range(61) if r.lo_edge <= i / 100 and (i / 100 < r.hi_edge or r.bin == 60)]
        assert r["count"] == len(inside), r
    assert sum(r["count"] for r in rows) == 61
