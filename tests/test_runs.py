"""Logged runs round-trip through the run-tracking views."""

from __future__ import annotations

import os
import tempfile

import pytest

from cellpulse.plans import runs, trends
from conftest import scale_dir


def test_logged_holdout_runs_feed_the_leaderboard(spark):
    store = tempfile.mkdtemp(prefix="cellpulse-runs-test-")
    scores = {r.governorate: (r.rmse, r.n) for r in trends.ar1_holdout_evaluation(spark, scale_dir("odd"), store=store).collect()}
    logged_runs = spark.read.parquet(os.path.join(store, "model_runs"))
    logged_metrics = spark.read.parquet(os.path.join(store, "run_metrics"))
    board = {r.governorate: r for r in runs.leaderboard(logged_runs, logged_metrics).collect()}
    assert set(board) == set(scores)
    for gov, (rmse, _) in scores.items():
        assert board[gov].model == "ar1" and board[gov].rank == 1 and board[gov].n_runs == 1
        assert board[gov].best_rmse == pytest.approx(rmse)
    hist = runs.history(logged_runs, logged_metrics).collect()
    assert len(hist) == len(scores)
    assert all(h.params["model"] == "ar1" and h.params["governorate"] == h.governorate for h in hist)
    assert all(h.status == "FINISHED" and h.duration_s >= 0 for h in hist)
    preds = spark.read.parquet(os.path.join(store, "predictions"))
    assert preds.select("run_id").distinct().count() == len(scores)
    assert preds.count() == sum(n for _, n in scores.values())
