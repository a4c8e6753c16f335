"""Rating prediction: held-out accuracy against always predicting the mean."""

from __future__ import annotations

import math

import pytest

from marquee.plans.prediction import predict_ratings
from marquee.tables import Tables


@pytest.mark.parametrize("where", ["sf0.01"])
def test_beats_mean_on_holdout(spark, data_root, where):
    t = Tables(spark, f"{data_root}/{where}")
    predictions, report = predict_ratings(t.title_basics, t.title_ratings, t.title_principals)
    assert report.holdout_titles > 0
    assert report.rmse <= 0.97 * report.baseline_rmse, report
    rows = predictions.collect()
    assert len(rows) == t.title_basics.count()
    assert all(math.isfinite(r.predicted) for r in rows)
