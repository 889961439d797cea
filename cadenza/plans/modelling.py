"""Splits, encodings and least-squares models of popularity.

Least squares is fitted from sufficient statistics: X'X and X'y are one
grouped aggregate over the training rows (one group per repeat or fold), and
the small normal equations are solved per group. So a fit costs one pass over
the data at any size, and ten repeats or five folds cost one pass too.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.columns import seeded_hash
from cadenza.operators import evaluation as E
from cadenza.operators import profiling as P
from cadenza.operators.splits import folds, holdout, stratified_three_way
from cadenza.plans.catalogue import catalogue_stages
from cadenza.session import attach_row
from cadenza.sources.tables import AUDIO_FEATURES

TARGET = "popularity"
TEST_SHARE = 0.2
REPEATS = 10
REPEAT_TEST_BOUND = 1073741824


def _model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue_stages(spark, tables_dir).model


# ---------------------------------------------------------------- splits


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split keyed on the track id."""
    return holdout(_model(spark, tables_dir), "track_id", TEST_SHARE).select("track_id", "h", "split")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """60/20/20 train / validation / test split inside each macro-genre."""
    return stratified_three_way(_model(spark, tables_dir), "track_id", "macro_genre").select(
        "track_id", "macro_genre", "split"
    )


def assign_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five folds in hash order, plain and stratified by macro-genre."""
    m = _model(spark, tables_dir).select("track_id", "macro_genre")
    plain = folds(m, "track_id", 5)
    both = folds(plain, "track_id", 5, stratum="macro_genre", out="strat_fold")
    return both.select("track_id", "macro_genre", "fold", "strat_fold")


def split_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, mean, deviation and a ten-bin popularity histogram of train and test."""
    m = holdout(_model(spark, tables_dir), "track_id", TEST_SHARE)
    stats = P.group_stats(m, ["split"], TARGET, median=False)
    bins = m.groupBy("split", F.least(F.floor(F.col(TARGET) / 10) + 1, F.lit(10)).cast("int").alias("bin")).agg(
        F.count("*").alias("count")
    )
    grid = stats.select("split", F.explode(F.sequence(F.lit(1), F.lit(10))).alias("bin"))
    return grid.join(bins, ["split", "bin"], "left").fillna(0, ["count"]).join(stats, "split").select(
        "split", "bin", F.col("count").cast("long"), "n", "mean", "sd"
    )


# ---------------------------------------------------------------- encodings


def target_encoding(train: DataFrame, category: str, target: str, smoothing: float = 10.0, min_n: float = 20.0) -> DataFrame:
    """Per category: sigmoid-weighted blend of its mean and the prior, fitted on train rows only.

    weight = 1 / (1 + exp(-(n - min_n) / smoothing)). Returns (category,
    encoding) plus a row with a null category holding the prior.
    """
    prior = train.agg(F.avg(target).alias("_prior"))
    g = train.groupBy(category).agg(F.count("*").alias("_n"), F.avg(target).alias("_m"))
    w = 1.0 / (1.0 + F.exp(-(F.col("_n") - min_n) / smoothing))
    return attach_row(g, prior).select(category, (w * F.col("_m") + (1 - w) * F.col("_prior")).alias("encoding"), "_prior")


def apply_target_encoding(df: DataFrame, enc: DataFrame, category: str, out: str) -> DataFrame:
    prior = enc.agg(F.first("_prior").alias("_p"))
    return attach_row(df.join(enc.drop("_prior"), category, "left"), prior).withColumn(
        out, F.coalesce(F.col("encoding"), F.col("_p"))
    ).drop("encoding", "_p")


def cross_fitted_encoding(train: DataFrame, category: str, target: str, key: str, out: str, parts: int = 5, smoothing: float = 10.0, min_n: float = 20.0) -> DataFrame:
    """`train` with a category encoding as in `target_encoding`, learned from other rows than the row itself.

    Rows are dealt into `parts` by their key's hash, and a part's encoding comes
    from all other parts. A model trained on it cannot read a row's own target
    out of its category, which it would trust far too much otherwise.
    """
    rows = train.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)))
    sums = rows.groupBy(F.col(category).alias("_c"), "_part").agg(F.count("*").alias("n"), F.sum(target).alias("s"))
    others = sums.withColumn("_for", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).filter("_for != _part")
    # one row per part
    priors = F.broadcast(others.groupBy("_for").agg((F.sum("s") / F.sum("n")).alias("_prior")))
    weight = 1.0 / (1.0 + F.exp(-(F.sum("n") - min_n) / smoothing))
    codes = others.groupBy("_for", "_c").agg((F.sum("s") / F.sum("n")).alias("_mean"), weight.alias("_weight"))
    coded = rows.join(codes, F.col(category).eqNullSafe(F.col("_c")) & (F.col("_part") == codes["_for"]), "left").drop("_c", "_for").join(priors, F.col("_part") == F.col("_for"), "left")
    code = F.coalesce(F.col("_weight") * F.col("_mean") + (1 - F.col("_weight")) * F.col("_prior"), F.col("_prior"))
    return coded.withColumn(out, code).drop("_part", "_for", "_prior", "_mean", "_weight")


def encoded_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = holdout(_model(spark, tables_dir), "track_id", TEST_SHARE)
    enc = target_encoding(m.filter(F.col("split") == "train"), "track_genre", TARGET)
    return apply_target_encoding(m, enc, "track_genre", "genre_encoded")


def target_encode_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed mean popularity of each fine genre learned on the training split only."""
    return encoded_genres(spark, tables_dir).select("track_id", "split", "track_genre", "genre_encoded")


# ---------------------------------------------------------------- least squares


def _design(features: list[str]) -> list:
    return [F.lit(1.0)] + [F.col(c).cast("double") for c in features]


def normal_equations(df: DataFrame, features: list[str], target: str, group: str | None = None) -> DataFrame:
    """One row per group with the entries of X'X (upper triangle) and X'y, intercept first."""
    x = _design(features)
    y = F.col(target).cast("double")
    k = len(x)
    aggs = [F.sum(x[i] * x[j]).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(x[i] * y).alias(f"xy_{i}") for i in range(k)]
    return (df.groupBy(group) if group else df.groupBy()).agg(*aggs)


def solve_normal_equations(rows: list, k: int) -> np.ndarray:
    xx = np.zeros((k, k))
    xy = np.zeros(k)
    for i in range(k):
        xy[i] = rows[f"xy_{i}"] or 0.0
        for j in range(i, k):
            xx[i, j] = xx[j, i] = rows[f"xx_{i}_{j}"] or 0.0
    return np.linalg.lstsq(xx, xy, rcond=None)[0]


def fit_least_squares(df: DataFrame, features: list[str], target: str, group: str | None = None) -> dict:
    """Coefficients (intercept first) per group value, or for the whole frame under key None.

    Only the small normal equations come back to the driver: (k+1)^2 numbers
    per group, whatever the number of rows.
    """
    k = len(features) + 1
    out = {}
    for row in normal_equations(df, features, target, group).collect():
        out[row[group] if group else None] = solve_normal_equations(row.asDict(), k)
    return out


def prediction(coefs: np.ndarray, features: list[str]) -> F.Column:
    return F.lit(float(coefs[0])) + sum(F.lit(float(b)) * F.col(c).cast("double") for b, c in zip(coefs[1:], features))


def grouped_prediction(df: DataFrame, coefs: dict, features: list[str], group: str) -> DataFrame:
    """Predict each row with the coefficients of its group (a small broadcast table)."""
    spark = df.sparkSession
    table = spark.createDataFrame(
        [(g, [float(v) for v in c]) for g, c in coefs.items()], f"{group} {dict(df.dtypes)[group]}, _b array<double>"
    )
    pred = F.col("_b")[0] + sum(F.col("_b")[i + 1] * F.col(c).cast("double") for i, c in enumerate(features))
    return df.join(F.broadcast(table), group).withColumn("prediction", pred).drop("_b")


def linear_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modelling rows with all nine features present, with the hold-out split."""
    m = _model(spark, tables_dir).dropna(subset=AUDIO_FEATURES)
    return holdout(m, "track_id", TEST_SHARE)


def popularity_linear_fit(spark: SparkSession, tables_dir: str):
    rows = linear_rows(spark, tables_dir)
    coefs = fit_least_squares(rows.filter(F.col("split") == "train"), AUDIO_FEATURES, TARGET)[None]
    test = rows.filter(F.col("split") == "test").withColumn("prediction", prediction(coefs, AUDIO_FEATURES))
    return coefs, test


def popularity_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients of popularity on the nine features, and test RMSE, MAE and R-squared."""
    coefs, test = popularity_linear_fit(spark, tables_dir)
    terms = spark.createDataFrame(
        [("intercept", float(coefs[0]))] + [(c, float(b)) for c, b in zip(AUDIO_FEATURES, coefs[1:])],
        "term string, value double",
    )
    scores = E.regression_scores(test, TARGET, "prediction").select(
        F.explode(F.array(
            F.struct(F.lit("test_rmse").alias("term"), F.col("rmse").alias("value")),
            F.struct(F.lit("test_mae").alias("term"), F.col("mae").alias("value")),
            F.struct(F.lit("test_r2").alias("term"), F.col("r2").alias("value")),
        )).alias("x")
    ).select("x.*")
    return terms.unionByName(scores)


def residual_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean residual of the linear model on test rows, with its 95% half-width, per macro-genre and overall."""
    _, test = popularity_linear_fit(spark, tables_dir)
    r = test.withColumn("residual", F.col(TARGET) - F.col("prediction")).select(
        F.explode(F.array(F.col("macro_genre"), F.lit("*"))).alias("grp"), "residual"
    )
    return P.mean_ci(r, ["grp"], "residual").select("grp", "n", "mean", "sd", "se", "ci95")


def repeated_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten seeded 75/25 splits of the linear model: per-repeat scores, mean (-1) and population deviation (-2)."""
    rows = linear_rows(spark, tables_dir).drop("h", "split")
    reps = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(REPEATS - 1))).alias("repeat"))
    reps = reps.withColumn(
        "is_test", seeded_hash(F.col("repeat"), "track_id") < REPEAT_TEST_BOUND
    )
    coefs = fit_least_squares(reps.filter(~F.col("is_test")), AUDIO_FEATURES, TARGET, group="repeat")
    pred = grouped_prediction(reps.filter(F.col("is_test")), coefs, AUDIO_FEATURES, "repeat")
    per = E.regression_scores(pred, TARGET, "prediction", ["repeat"]).select(
        F.col("repeat").cast("int"),
        F.explode(F.array(
            F.struct(F.lit("rmse").alias("metric"), F.col("rmse").alias("value")),
            F.struct(F.lit("mae").alias("metric"), F.col("mae").alias("value")),
            F.struct(F.lit("r2").alias("metric"), F.col("r2").alias("value")),
        )).alias("x"),
    ).select("repeat", "x.metric", "x.value")
    summary = per.groupBy("metric").agg(F.avg("value").alias("m"), F.stddev_pop("value").alias("s"))
    return per.unionByName(summary.select(F.lit(-1).alias("repeat"), "metric", F.col("m").alias("value"))).unionByName(
        summary.select(F.lit(-2).alias("repeat"), "metric", F.col("s").alias("value"))
    )


def cross_val_predict(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Out-of-fold linear predictions for every row, with pooled RMSE, MAE and R-squared.

    The normal equations of all rows minus those of fold f give the fit
    without fold f, so all five fits come from one aggregate.
    """
    # folds are those of all model rows, complete or not
    assigned = folds(_model(spark, tables_dir).select("track_id"), "track_id", k).select("track_id", "fold")
    rows = linear_rows(spark, tables_dir).drop("split").join(assigned, "track_id")
    per_fold = normal_equations(rows, AUDIO_FEATURES, TARGET, group="fold").collect()
    kk = len(AUDIO_FEATURES) + 1
    total = {key: sum((r[key] or 0.0) for r in per_fold) for key in per_fold[0].asDict() if key != "fold"}
    coefs = {}
    for r in per_fold:
        rest = {key: total[key] - (r[key] or 0.0) for key in total}
        coefs[r["fold"]] = solve_normal_equations(rest, kk)
    pred = grouped_prediction(rows, coefs, AUDIO_FEATURES, "fold")
    pooled = E.regression_scores(pred, TARGET, "prediction")
    return attach_row(pred.select("track_id", "fold", TARGET, "prediction"), pooled.select("rmse", "mae", "r2"))
