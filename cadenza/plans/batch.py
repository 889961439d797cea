"""The catalogue batch run: clean, explore, model and cluster, in that order.

Each stage writes its tables under `<out_dir>/<stage>` and then a completion
marker. Later stages read what the earlier ones wrote (the modelling table,
the unique tracks), so a run that stopped can be resumed from a named stage
without repeating the finished ones. A stage that raises stops the run: it
is reported as failed with its error and the stages after it as not run.

The result is one row per stage with its status, seconds and tables, so a
scheduler or a person can see where a run stands.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import evaluation as E
from cadenza.operators import profiling as P
from cadenza.operators.splits import holdout
from cadenza.plans.catalogue import write_basic_clean, write_final_catalogue, write_model_table
from cadenza.plans.clusters import load_or_run_kmeans_sweep
from cadenza.plans.exploration import SUMMARY_COLUMNS
from cadenza.plans.modelling import TARGET, TEST_SHARE, fit_least_squares, prediction
from cadenza.plans.statistics import PEARSON_COLUMNS, pearson
from cadenza.session import mark_complete, saved_folder, saved_output_exists
from cadenza.sources.tables import AUDIO_FEATURES, write_table

STAGES = ("clean", "explore", "model", "cluster")


def _clean(spark: SparkSession, tables_dir: str, root: str) -> list[str]:
    out = f"{root}/clean"
    write_basic_clean(spark, tables_dir, out)
    write_model_table(spark, tables_dir, out)
    write_final_catalogue(spark, tables_dir, out)
    return ["tracks_long", "tracks_unique", "basic_clean_report", "tracks_model", "model_table_report",
            "removed_non_originals", "rejects_by_genre", "rejected_featuring", "tracks_clean_final"]


def _explore(spark: SparkSession, tables_dir: str, root: str) -> list[str]:
    out = f"{root}/explore"
    model = spark.read.parquet(f"{root}/clean/tracks_model")
    unique = spark.read.parquet(f"{root}/clean/tracks_unique")
    write_table(P.numeric_summary(model, SUMMARY_COLUMNS), f"{out}/numeric_summary")
    write_table(pearson(unique, PEARSON_COLUMNS), f"{out}/pearson_matrix")
    write_table(P.group_stats(model, ["macro_genre"], TARGET), f"{out}/popularity_by_genre")
    write_table(
        model.groupBy("macro_genre").agg(F.count("*").alias("tracks"), *[F.avg(c).alias(c) for c in AUDIO_FEATURES]),
        f"{out}/genre_feature_profile",
    )
    return ["numeric_summary", "pearson_matrix", "popularity_by_genre", "genre_feature_profile"]


def _model(spark: SparkSession, tables_dir: str, root: str) -> list[str]:
    out = f"{root}/model"
    rows = holdout(spark.read.parquet(f"{root}/clean/tracks_model").dropna(subset=AUDIO_FEATURES), "track_id", TEST_SHARE)
    write_table(rows.select("track_id", "h", "split"), f"{out}/holdout_split")
    split = spark.read.parquet(f"{out}/holdout_split")
    rows = rows.drop("h", "split").join(split, "track_id")
    coefs = fit_least_squares(rows.filter(F.col("split") == "train"), AUDIO_FEATURES, TARGET)[None]
    terms = [("intercept", float(coefs[0]))] + [(c, float(b)) for c, b in zip(AUDIO_FEATURES, coefs[1:])]
    write_table(spark.createDataFrame(terms, "term string, value double"), f"{out}/linear_coefficients")
    test = rows.filter(F.col("split") == "test").withColumn("prediction", prediction(coefs, AUDIO_FEATURES))
    write_table(E.regression_scores(test, TARGET, "prediction"), f"{out}/linear_test_scores")
    return ["holdout_split", "linear_coefficients", "linear_test_scores"]


def _cluster(spark: SparkSession, tables_dir: str, root: str) -> list[str]:
    out = f"{root}/cluster"
    sweep = load_or_run_kmeans_sweep(spark, tables_dir)
    names = ["kmeans_scores", "kmeans_labels", "kmeans_centres"]
    for name in names:
        write_table(spark.read.parquet(f"{sweep}/{name}"), f"{out}/{name}")
    return names


STAGE_JOBS: dict[str, Callable[[SparkSession, str, str], list[str]]] = {
    "clean": _clean, "explore": _explore, "model": _model, "cluster": _cluster,
}


def run_catalogue_batch(spark: SparkSession, tables_dir: str, out_dir: str, start_at: str = "clean") -> DataFrame:
    """Run the stages from `start_at` on; earlier stages must have finished in an earlier run."""
    if start_at not in STAGES:
        raise ValueError(f"unknown stage {start_at!r}; stages are {', '.join(STAGES)}")
    root = out_dir.rstrip("/")
    first = STAGES.index(start_at)
    missing = [s for s in STAGES[:first] if not saved_output_exists(spark, f"{root}/{s}")]
    if missing:
        raise ValueError(f"cannot start at {start_at!r}: stage(s) {', '.join(missing)} have not finished under {root}")
    report = []
    failed = False
    for position, stage in enumerate(STAGES):
        if position < first:
            report.append((stage, position, "skipped", None, None, None))
            continue
        if failed:
            report.append((stage, position, "not_run", None, None, None))
            continue
        started = time.monotonic()
        mark_complete(spark, f"{root}/{stage}", "running")
        try:
            tables = STAGE_JOBS[stage](spark, tables_dir, root)
            mark_complete(spark, f"{root}/{stage}")
            report.append((stage, position, "done", time.monotonic() - started, [f"{root}/{stage}/{t}" for t in tables], None))
        except Exception as exc:  # the failure is reported and stops the run
            failed = True
            report.append((stage, position, "failed", time.monotonic() - started, None, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(
        report, "stage string, position int, status string, seconds double, tables array<string>, error string"
    )


def catalogue_batch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four stages over the given tables, written under the shared checkpoint folder."""
    out = saved_folder(spark, "catalogue_batch", tables_dir, ["tracks_raw", "genre_map"], list(STAGES))
    return run_catalogue_batch(spark, tables_dir, out)
