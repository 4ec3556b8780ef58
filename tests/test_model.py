"""Forecast laws: saved and reloaded models agree, predictions stay in range."""

from __future__ import annotations

import threading

import pytest

from obsflow import workflows

from .conftest import folder


@pytest.fixture(scope="module")
def data_dir():
    return folder("sf0.001")


def test_evaluation_laws(spark, data_dir):
    r = workflows.train_and_evaluate(spark, data_dir).first()
    assert r["train_rows"] + r["test_rows"] > 0
    assert r["model_rmse"] >= r["model_mae"]
    assert r["beats_baseline"] == (r["model_mae"] < r["baseline_mae"])


def test_roundtrip_is_exact(spark, data_dir):
    r = workflows.model_roundtrip(spark, data_dir).first()
    assert r["feature_names"] == ["temperature_c", "humidity_pct", "wind_speed_kmh",
                                  "temp_rolling_avg_c", "hour_sin", "hour_cos"]
    assert r["num_trees"] == 100 and r["max_abs_diff"] == 0.0


def test_predictions_in_training_range(spark, data_dir):
    t = workflows._trained(spark, data_dir)
    preds = workflows.forest_predict(spark, data_dir).collect()
    assert all(t.label_min - 1e-9 <= p["model_pred"] <= t.label_max + 1e-9 for p in preds)
    latest = workflows.forecast_latest(spark, data_dir).collect()
    assert all(t.label_min - 1e-9 <= p["predicted_next_temp"] <= t.label_max + 1e-9 for p in latest)
    mae = sum(abs(p["target_next_temp"] - p["model_pred"]) for p in preds) / len(preds)
    overall = workflows.train_and_evaluate(spark, data_dir).first()["model_mae"]
    assert abs(mae - overall) < 1e-9
    by_city = workflows.model_metrics_by_city(spark, data_dir).collect()
    weighted = sum(c["scored_rows"] * c["model_mae"] for c in by_city) / sum(c["scored_rows"] for c in by_city)
    assert abs(weighted - overall) < 1e-9


def test_errors_by_horizon_add_up(spark, data_dir):
    horizons = workflows.forecast_horizon_metrics(spark, data_dir).collect()
    overall = workflows.train_and_evaluate(spark, data_dir).first()
    scored = sum(h["scored_rows"] for h in horizons)
    assert min(h["horizon_hours"] for h in horizons) >= 1
    for error in ("baseline_mae", "model_mae"):
        assert sum(h["scored_rows"] * h[error] for h in horizons) / scored == pytest.approx(overall[error])
