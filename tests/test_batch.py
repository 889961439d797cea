"""The catalogue batch run: stages in order, resume from a named stage, stop at a failure."""

from __future__ import annotations

import os
import tempfile

import pytest

from cadenza.plans.batch import STAGES, run_catalogue_batch
from cadenza.plans.catalogue import catalogue_stages


def _status(report):
    return {r["stage"]: r["status"] for r in report.collect()}


def test_full_run_then_resume(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cadenza-batch-")
    report = run_catalogue_batch(spark, sf0001, out)
    assert _status(report) == {s: "done" for s in STAGES}
    model = spark.read.parquet(os.path.join(out, "clean", "tracks_model"))
    assert model.count() == catalogue_stages(spark, sf0001).model.count()
    labels = spark.read.parquet(os.path.join(out, "cluster", "kmeans_labels"))
    assert labels.count() > 0
    scores = spark.read.parquet(os.path.join(out, "model", "linear_test_scores")).first()
    assert scores["rmse"] >= scores["mae"] >= 0

    resumed = run_catalogue_batch(spark, sf0001, out, start_at="model")
    assert _status(resumed) == {"clean": "skipped", "explore": "skipped", "model": "done", "cluster": "done"}


def test_resume_needs_finished_earlier_stages(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cadenza-batch-")
    with pytest.raises(ValueError, match="have not finished"):
        run_catalogue_batch(spark, sf0001, out, start_at="explore")
    with pytest.raises(ValueError, match="unknown stage"):
        run_catalogue_batch(spark, sf0001, out, start_at="deploy")


def test_failed_stage_stops_the_run(spark):
    tables = tempfile.mkdtemp(prefix="cadenza-empty-")
    out = tempfile.mkdtemp(prefix="cadenza-batch-")
    rows = run_catalogue_batch(spark, tables, out).collect()
    status = {r["stage"]: r["status"] for r in rows}
    assert status == {"clean": "failed", "explore": "not_run", "model": "not_run", "cluster": "not_run"}
    assert rows[0]["error"]
