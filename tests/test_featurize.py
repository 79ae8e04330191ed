"""New rows get the same features from saved lookups as in the matrix they were fitted for."""

import os

from slotcast.plans.features import fit_feature_lookups, run_forecast_features
from slotcast.plans.featurize import featurize_new_rows, run_featurize_from_saved_lookups
from slotcast.schema import FORECAST_FEATURES
from slotcast.sources.observations import load_test


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0], str(r)))


def test_saved_lookups_repeat_the_test_matrix(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    fit_feature_lookups(spark, folder, str(tmp_path / "lookups"))
    new = _sorted(featurize_new_rows(load_test(spark, folder), str(tmp_path / "lookups")))
    old = _sorted(run_forecast_features(spark, folder).filter("not is_train").select("Index", *FORECAST_FEATURES))
    assert len(new) == len(old) > 0
    for a, b in zip(new, old):
        assert all(x == y or abs(x - y) <= 1e-9 for x, y in zip(a, b)), (a, b)


def test_live_rows_have_every_feature(spark, data_root):
    folder = os.path.join(data_root, "odd")
    out = run_featurize_from_saved_lookups(spark, folder)
    assert out.columns == ["obs_id", "received_at", *FORECAST_FEATURES]
    assert out.count() == spark.read.parquet(f"{folder}/demand_feed.parquet").count()
    assert out.filter(" or ".join(f"{c} is null" for c in FORECAST_FEATURES)).count() == 0
