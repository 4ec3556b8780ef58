"""Smoothed forecasts against a loop over each city, and the coverage of forecast ranges."""

from __future__ import annotations

import numpy as np
import pytest

from obsflow import catalog, workflows
from obsflow.plans import smoothing

from .conftest import folder


@pytest.mark.parametrize("name, hours", [("sf0.001", 24), ("odd", 5)])
def test_smoothed_levels_equal_a_loop(spark, name, hours):
    cleaned = catalog.clean_observations(spark, folder(name))
    rows = smoothing.scored_weights(cleaned, hours * 3600).collect()
    keyed = sorted(((r["city"], r["observed_at"], r["temperature_c"]) for r in cleaned.collect() if r["city"] is not None and r["observed_at"] is not None),
                   key=lambda r: r[:2])
    targets = {(r["city"], r["observed_at"]): r["target_next_temp"] for r in catalog.engineer_features(spark, folder(name)).collect()}
    parts = {(r["city"], r["observed_at"]): r["split"] for r in catalog.time_ordered_split(spark, folder(name)).collect() if r["complete"]}
    means = {}
    for percent in range(10, 101, 10):
        errors, level, last = {"train": [], "test": []}, None, None
        for city, at, temperature in keyed:
            level = level if city == last else None
            last = city
            if temperature is not None:
                level = temperature if level is None else percent / 100 * temperature + (1 - percent / 100) * level
            if (city, at) in parts:
                errors[parts[city, at]].append(abs(targets[city, at] - level))
        means[percent] = [np.mean(errors[p]) for p in ("train", "test")]
    assert {r["weight_pct"]: [r["train_mae"], r["test_mae"]] for r in rows} == {p: pytest.approx(m) for p, m in means.items()}
    assert [r["weight_pct"] for r in rows if r["chosen"]] == [min(means, key=lambda p: (means[p][0], -p))]


def test_full_weight_is_persistence(spark):
    rows = {r["weight_pct"]: r for r in workflows.smoothed_baseline(spark, folder("sf0.001")).collect()}
    baseline = workflows.time_split_evaluation(spark, folder("sf0.001")).first()["baseline_mae"]
    assert rows[100]["test_mae"] == pytest.approx(baseline)
    empty = smoothing.scored_weights(catalog.clean_observations(spark, folder("sf0.001")).where("false")).collect()
    assert [(r["train_mae"], r["test_mae"], r["chosen"]) for r in empty] == [(None, None, False)] * 10


def test_ranges_cover_four_fifths(spark):
    rows = workflows.forecast_ranges(spark, folder("sf0.01")).toPandas()
    targets = [r["target_next_temp"] for r in workflows._trained(spark, folder("sf0.01"), "time").split.where("split = 'train' and complete").collect()]
    assert len(rows) > 1000
    assert 0.7 <= rows["target_next_temp"].between(rows["low_temp"], rows["high_temp"]).mean() <= 0.9
    assert (rows["low_temp"] <= rows["high_temp"]).all()
    assert rows[["low_temp", "high_temp", "model_pred"]].min().min() >= min(targets) and rows[["low_temp", "high_temp", "model_pred"]].max().max() <= max(targets)
    assert (rows["high_temp"] - rows["low_temp"]).mean() < np.subtract(*np.quantile(targets, [0.9, 0.1]))
