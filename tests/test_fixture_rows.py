"""Hand-computed values on an eight-row fixture: cleaning fills, and the
geohash-keyed frequency, target encodings, history profiles and codes."""

import pytest

from fixture_tables import write_tables
from slotcast.plans import encoding


@pytest.fixture(scope="module")
def folder(spark, tmp_tables):
    return write_tables(spark, str(tmp_tables / "eight_rows"))


def by_key(df, *cols):
    return {(r["is_train"], r["Index"]): tuple(r[c] for c in cols) for r in df.collect()}


def test_geohash_keyed_features(spark, folder):
    freq = by_key(encoding.run_frequency_encode(spark, folder), "geohash_freq")
    exp = {r["Index"]: r["geohash_target_mean"] for r in encoding.run_target_encode_expanding(spark, folder).collect()}
    full = {r["Index"]: r["geohash_target_mean"] for r in encoding.run_target_encode_full(spark, folder).collect()}
    oof = {r["Index"]: r["geohash_target_mean_oof"] for r in encoding.run_target_encode_oof(spark, folder).collect()}
    hist = by_key(encoding.run_history_profiles(spark, folder), "hist_geo_time", "hist_geo")
    code = by_key(encoding.run_label_encode(spark, folder), "geohash")
    want = {
        (True, 0): (0.5, 0.5, 0.493548, 0.35, 0.6, 0),
        (True, 1): (0.5, 0.5, 0.493548, 0.35, 0.6, 0),
        (True, 2): (0.375, 0.5, 0.509375, 0.35, 0.6, 1),
        (True, 3): (0.5, 0.49375, 0.49375, 0.1, 0.4, 0),
        (True, 4): (0.375, 0.503226, 0.503226, 0.6, 0.6, 1),
        (True, 5): (0.375, 0.503226, 0.503226, 0.35, 0.6, 1),
        (False, 0): (0.5, 0.487879, 0.487879, 0.7, 0.4, 0),
        (False, 1): (0.125, 0.5, 0.5, 0.35, 0.6, 2),
    }
    for (is_train, idx), (f, e, o, hgt, hg, c) in want.items():
        assert freq[(is_train, idx)][0] == pytest.approx(f)
        enc = exp[idx] if is_train else full[idx]
        assert enc == pytest.approx(e, abs=1e-6)
        if is_train:
            assert oof[idx] == pytest.approx(o, abs=1e-6)
        assert hist[(is_train, idx)] == pytest.approx((hgt, hg), abs=1e-9)
        assert code[(is_train, idx)][0] == c
