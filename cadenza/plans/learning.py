"""Classification and regression models of the catalogue, their evaluation and explanation.

Split criteria and the multiway (ID3) tree are grouped aggregates grown one
level per job. The forest of fine genres, the trees of the imputed validation
and logistic models are MLlib estimators; the other forests and trees come from
`cadenza.operators.tree_growth`. Fitted models are saved under a model folder
and loaded instead of refitted when present.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from math import ceil

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.operators import boosting
from cadenza.operators import evaluation as E
from cadenza.operators.splits import holdout, stratified_three_way
from cadenza.operators.tree_growth import Growth, grow_trees, importances, node_table, trees_of, without_idle_cuts
from cadenza.operators.trees import PREDICTED_ROWS, Trees, with_scores
from cadenza.plans.catalogue import catalogue_stages, recommendation_catalogue
from cadenza.plans.modelling import cross_fitted_encoding, encoded_genres
from cadenza.session import attach_row, checkpoint_dir, cut_lineage, mark_complete, saved_folder, saved_output_exists
from cadenza.sources.tables import AUDIO_FEATURES

CATEGORICAL = ["key", "mode", "time_signature", "explicit", "macro_genre"]
LABEL = "is_popular"
#: The single trees of genre and popularity: smaller leaves only learn noise.
SINGLE_TREE = Growth(leaf_rows=20, between=True)
TREE_FEATURES = [*AUDIO_FEATURES, "key", "mode", "time_signature", "duration_min", "explicit_num"]
LOG_FEATURES = ["log_instrumentalness", "log_speechiness", "log_acousticness"]
POPULARITY_FEATURES = [*TREE_FEATURES, *LOG_FEATURES, "electronic_ratio", "genre_encoded"]
EPS = 1e-9


def _model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue_stages(spark, tables_dir).model.withColumn("explicit_num", F.col("explicit").cast("double"))


# ---------------------------------------------------------------- split criteria


def _impurity(counts: DataFrame, keys: list[str], label: str) -> DataFrame:
    """Entropy (-sum p log2(p + 1e-9)) and Gini (1 - sum p^2) per key group from label counts."""
    tot = counts.groupBy(*keys).agg(F.sum("c").alias("n"))
    p = (counts.join(tot, keys) if keys else attach_row(counts, tot)).withColumn("p", F.col("c") / F.col("n"))
    return p.groupBy(*keys).agg(
        F.first("n").alias("n"),
        (-F.sum(F.col("p") * F.log2(F.col("p") + EPS))).alias("entropy"),
        (1 - F.sum(F.col("p") * F.col("p"))).alias("gini"),
    )


def split_gains(df: DataFrame, features: list[str], label: str, node: list[str] | None = None) -> DataFrame:
    """Entropy and Gini gain of splitting each node on each categorical feature (one branch per value)."""
    node = node or []
    long = df.select(
        *node, F.col(label).alias("_y"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features])).alias("x"),
    ).select(*node, "_y", "x.feature", "x.value")
    by_value = _impurity(long.groupBy(*node, "feature", "value", "_y").agg(F.count("*").alias("c")), [*node, "feature", "value"], "_y")
    parent = _impurity(df.groupBy(*node, F.col(label).alias("_y")).agg(F.count("*").alias("c")), node, "_y") if node else None
    if parent is None:
        parent = _impurity(df.groupBy(F.col(label).alias("_y")).agg(F.count("*").alias("c")), [], "_y")
        joined = attach_row(by_value, parent.select(F.col("n").alias("pn"), F.col("entropy").alias("pe"), F.col("gini").alias("pg")))
    else:
        joined = by_value.join(parent.select(*node, F.col("n").alias("pn"), F.col("entropy").alias("pe"), F.col("gini").alias("pg")), node)
    return joined.groupBy(*node, "feature").agg(
        (F.first("pe") - F.sum(F.col("n") / F.col("pn") * F.col("entropy"))).alias("entropy"),
        (F.first("pg") - F.sum(F.col("n") / F.col("pn") * F.col("gini"))).alias("gini"),
    )


def categorical_split_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entropy and Gini gain of each categorical attribute for the popular flag, with the best per criterion."""
    g = split_gains(_model(spark, tables_dir), CATEGORICAL, LABEL)
    order = F.create_map(*[x for i, f in enumerate(CATEGORICAL) for x in (F.lit(f), F.lit(i))])
    long = g.select("feature", F.explode(F.array(
        F.struct(F.lit("entropy").alias("criterion"), F.col("entropy").alias("gain")),
        F.struct(F.lit("gini").alias("criterion"), F.col("gini").alias("gain")),
    )).alias("x")).select("feature", "x.criterion", "x.gain")
    # five features x two criteria: a small table
    w = Window.partitionBy("criterion").orderBy(F.col("gain").desc(), order[F.col("feature")])
    return long.withColumn("best", F.row_number().over(w) == 1)


def grow_multiway_tree(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """ID3: one child per value, each feature once per path, entropy gain, stop when pure,
    out of features or no positive gain. Returns one row per leaf: rule, depth, prediction, rows.

    Each level is one set of grouped aggregates over the rows still in
    growing nodes; a row carries its path, so nodes never gather their rows.
    """
    spark = df.sparkSession
    rows = df.select(*[F.col(f).cast("string").alias(f) for f in features], F.col(label).cast("int").alias("_y")).withColumn(
        "_path", F.array().cast("array<string>")
    ).withColumn("_used", F.array().cast("array<string>"))
    leaves = []
    order = {f: i for i, f in enumerate(features)}
    for depth in range(len(features) + 1):
        if rows.isEmpty():
            break
        stats = rows.groupBy("_path").agg(
            F.count("*").alias("n"), F.sum("_y").alias("pos"), F.first("_used").alias("_used")
        )
        gains = split_gains(rows.withColumn("_node", F.array_join("_path", " AND ")), features, "_y", node=["_node"])
        used = stats.select(F.array_join("_path", " AND ").alias("_node"), "_used", "n", "pos")
        cand = gains.join(used, "_node").filter(~F.array_contains("_used", F.col("feature")))
        rank = F.create_map(*[x for f, i in order.items() for x in (F.lit(f), F.lit(i))])
        # gains are compared at 12 decimals so summation-order noise cannot decide a split
        w = Window.partitionBy("_node").orderBy(F.round("entropy", 12).desc(), rank[F.col("feature")])
        best = cand.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(
            "_node", "feature", F.round("entropy", 12).alias("entropy")
        )
        nodes = used.join(best, "_node", "left")
        pure = (F.col("pos") == 0) | (F.col("pos") == F.col("n"))
        is_leaf = pure | F.col("feature").isNull() | (F.col("entropy") <= 0)
        nodes = nodes.withColumn("_leaf", is_leaf)
        leaf_rows = nodes.filter("_leaf").select(
            F.col("_node").alias("rule"), F.lit(depth).alias("depth"),
            F.when(F.col("pos") * 2 > F.col("n"), 1).otherwise(0).alias("prediction"), F.col("n").alias("rows"),
        )
        leaves.append(leaf_rows)
        split = nodes.filter(~F.col("_leaf")).select("_node", F.col("feature").alias("_f"))
        rows = rows.withColumn("_node", F.array_join("_path", " AND ")).join(split, "_node").select(
            *features, "_y",
            F.concat("_path", F.array(F.concat(F.col("_f"), F.lit("="), F.element_at(
                F.map_from_arrays(F.array(*[F.lit(f) for f in features]), F.array(*[F.col(f) for f in features])), F.col("_f")
            )))).alias("_path"),
            F.concat("_used", F.array("_f")).alias("_used"),
        )
        rows = cut_lineage(rows)
    out = leaves[0]
    for part in leaves[1:]:
        out = out.unionByName(part)
    return out.select("rule", F.col("depth").cast("int"), F.col("prediction").cast("int"), F.col("rows").cast("long"))


def id3_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rule per leaf of the multiway entropy tree of the popular flag on categorical attributes."""
    checkpoint_dir(spark)
    return grow_multiway_tree(_model(spark, tables_dir), CATEGORICAL, LABEL)


# ---------------------------------------------------------------- MLlib models


def model_folder(spark: SparkSession, name: str, tables_dir: str, params: dict) -> str:
    """A folder under the shared checkpoint location named by the model, its data and parameters."""
    return saved_folder(spark, name, tables_dir, ["tracks_raw", "genre_map"], params)


def spread(df: DataFrame, key: str = "track_id") -> DataFrame:
    """`df` computed once and dealt over all cores: growing trees is costly even on few rows."""
    return cut_lineage(df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), key))


def fit_or_load(pipeline: Pipeline | Callable[[], Pipeline], train: DataFrame, path: str) -> PipelineModel:
    """Load the fitted pipeline saved at `path`, or fit it on `train` and save it there.

    `pipeline` may be a function, called only if there is something to fit.
    """
    try:
        return PipelineModel.load(path)
    except Exception as exc:
        if "does not exist" not in str(exc) and "PATH_NOT_FOUND" not in str(exc) and "Input path" not in str(exc):
            raise
    model = (pipeline if isinstance(pipeline, Pipeline) else pipeline()).fit(train)
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def _assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol="_x", handleInvalid="keep")


def _imputed_assembler(features: list[str]) -> list:
    """Median imputation fitted on the training rows, then one feature vector."""
    from pyspark.ml.feature import Imputer

    filled = [f"_i_{c}" for c in features]
    return [Imputer(inputCols=features, outputCols=filled, strategy="median"), _assembler(filled)]


def _as_double(df: DataFrame, features: list[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in features})


def _vector_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog, _ = recommendation_catalogue(spark, tables_dir)
    model = catalogue_stages(spark, tables_dir).model.select("track_id", LABEL)
    return catalog.select("track_id", "macro_genre", "features").join(model, "track_id").withColumn(
        "_x", array_to_vector("features")
    )


def popular_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpenalised logistic model of the popular flag on standardised features, with test accuracy."""
    rows = holdout(_vector_rows(spark, tables_dir), "track_id")
    lr = LogisticRegression(featuresCol="_x", labelCol=LABEL, family="binomial", regParam=0.0,
                            standardization=False, maxIter=200, tol=1e-10)
    model = lr.fit(rows.filter(F.col("split") == "train"))
    terms = [("intercept", float(model.intercept))] + [
        (f, float(c)) for f, c in zip(AUDIO_FEATURES, model.coefficients.toArray())
    ]
    coef = spark.createDataFrame(terms, "term string, value double")
    acc = model.transform(rows.filter(F.col("split") == "test")).agg(
        F.avg((F.col("prediction") == F.col(LABEL)).cast("double")).alias("value")
    ).select(F.lit("test_accuracy").alias("term"), "value")
    return coef.unionByName(acc)


def genre_multinomial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial logistic model of macro-genre with a unit L2 penalty on the summed loss.

    MLlib minimises the mean loss plus regParam / 2 |W|^2, so regParam = 1 / n_train
    gives the summed loss plus 0.5 |W|^2. Labels are indexed in sorted order, so the
    first of equal probabilities is the label that sorts first.
    """
    rows = holdout(_vector_rows(spark, tables_dir), "track_id")
    train = rows.filter(F.col("split") == "train")
    n = train.count()
    indexer = StringIndexer(inputCol="macro_genre", outputCol="_label", stringOrderType="alphabetAsc").fit(train)
    lr = LogisticRegression(featuresCol="_x", labelCol="_label", family="multinomial", regParam=1.0 / n,
                            elasticNetParam=0.0, standardization=False, maxIter=300, tol=1e-10)
    model = lr.fit(indexer.transform(train))
    test = model.transform(rows.filter(F.col("split") == "test"))
    labels = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return labels.transform(test).select(
        "track_id", "macro_genre", "predicted", F.array_max(vector_to_array("probability")).alias("probability")
    )


def _tree_classifier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stratified_three_way(_vector_rows(spark, tables_dir), "track_id", "macro_genre")


def genre_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary Gini tree of macro-genre with at least 20 rows per leaf; test predictions."""
    data, labels = _labelled_rows(_tree_classifier_rows(spark, tables_dir))
    tree = grow_trees(data.filter(F.col("split") == "train"), "track_id", "features", "_label", len(labels), SINGLE_TREE)
    likeliest = tree.value.argmax(axis=1).astype(np.float64)
    test = data.filter(F.col("split") == "test")
    found = with_scores(test, [F.col("track_id"), F.col("macro_genre")], "features", lambda: lambda x: likeliest[tree.leaves(x)], PREDICTED_ROWS)
    return found.select("track_id", "macro_genre", F.element_at(F.lit(labels), F.col("scores")[0].cast("int") + 1).alias("predicted"))


def popularity_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared-error regression tree of popularity with at least 20 rows per leaf; test predictions."""
    rows = holdout(_model(spark, tables_dir).dropna(subset=TREE_FEATURES), "track_id")
    rows = spread(rows.select("track_id", "popularity", "split", feature_vector(TREE_FEATURES).alias("vector")))
    tree = grow_trees(rows.filter(F.col("split") == "train"), "track_id", "vector", "popularity", 0, SINGLE_TREE)
    test = rows.filter(F.col("split") == "test")
    found = with_scores(test, [F.col("track_id"), F.col("popularity")], "vector", lambda: lambda x: tree.value[tree.leaves(x)], PREDICTED_ROWS)
    return found.select("track_id", "popularity", F.col("scores")[0].alias("prediction"))


# Tree-growth memory and node-id caching only change how MLlib schedules the
# work (fewer passes per tree), not the fitted model.
GROWTH = {"maxMemoryInMB": 1024, "cacheNodeIds": True}
# At least 20 rows per leaf, as in the single trees: smaller leaves only learn noise.
FOREST_PARAMS = {"numTrees": 300, "maxDepth": 30, "minInstancesPerNode": 20, "seed": 42}
#: Rows per leaf of the popularity forest, and step, row share and rows per leaf of the boosted model.
#: Which one is used is decided on folds of the training rows.
FOREST_LEAF_ROWS = (20, 100, 300)
BOOSTED_SETTINGS = [
    boosting.Setting(300, 8, step, row_share, leaf_rows)
    for step, row_share, leaf_rows in ((0.1, 1.0, 20), (0.03, 0.8, 50), (0.01, 0.5, 100), (0.003, 0.5, 100), (0.003, 0.5, 300))
]


def _popularity_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encoded_genres(spark, tables_dir).withColumn("explicit_num", F.col("explicit").cast("double"))


def popularity_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """All rows with the features of the popularity models, and the training rows to fit them on.

    For fitting, a row's genre encoding comes from other training rows than itself.
    """
    frame = _popularity_frame(spark, tables_dir).select("track_id", "split", "popularity", "track_genre", *POPULARITY_FEATURES)
    # fitting passes over the table many times, so it is computed once
    rows = cut_lineage(_as_double(frame, POPULARITY_FEATURES))
    train = rows.filter(F.col("split") == "train").drop("genre_encoded")
    return rows, spread(cross_fitted_encoding(train, "track_genre", "popularity", "track_id", "genre_encoded"))


@dataclass(frozen=True)
class Forest:
    """Fitted trees and the medians of the training rows that stand for missing features."""

    features: list[str]
    medians: list[float]
    trees: Trees

    def vector(self) -> F.Column:
        return F.array(*[F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(m)) for c, m in zip(self.features, self.medians)])

    def predictions(self, rows: DataFrame, kept: list[str]) -> DataFrame:
        """The `kept` columns of every row, its `vector` of features and the mean `prediction` of all trees."""
        trees = self.trees
        mean = lambda x: trees.value[trees.leaves(x)].mean(axis=1)[:, None]
        found = with_scores(rows.withColumn("vector", self.vector()), [F.col(c) for c in [*kept, "vector"]], "vector", lambda: mean, PREDICTED_ROWS)
        return found.select(*kept, "vector", F.col("scores")[0].alias("prediction"))

    def likeliest(self, rows: DataFrame, kept: list[str], classes: list[str]) -> DataFrame:
        """The `kept` columns of every row and the class with the highest mean share over all trees, the first of equal ones."""
        trees = self.trees

        def best(x: np.ndarray) -> np.ndarray:
            # tree by tree, as the shares of all trees at once would fill the memory
            shares = sum(trees.value[leaf] for leaf in trees.leaves(x).T)
            return shares.argmax(axis=1)[:, None].astype(np.float64)

        found = with_scores(rows.withColumn("vector", self.vector()), [F.col(c) for c in kept], "vector", lambda: best, PREDICTED_ROWS)
        return found.select(*kept, F.element_at(F.lit(classes), F.col("scores")[0].cast("int") + 1).alias("predicted"))


def fit_forest(train: DataFrame, params: dict, features: list[str] = POPULARITY_FEATURES, target: str = "popularity", classes: int = 0) -> Forest:
    """A forest of `target` with median imputation, both fitted on `train`.

    A node compares a third of the features, or for class numbers their square root.
    """
    medians = train.agg(*[F.percentile_approx(F.nanvl(F.col(c).cast("double"), F.lit(None)), 0.5) for c in features]).first()
    unfitted = Forest(features, [0.0 if m is None else m for m in medians], None)
    tried = ceil(len(features) ** 0.5 if classes else len(features) / 3)
    growth = Growth(params["numTrees"], params["maxDepth"], params.get("minInstancesPerNode", 1), tried, redraw=True, bins=32)
    rows = train.select("track_id", target, unfitted.vector().alias("vector"))
    return replace(unfitted, trees=grow_trees(rows, "track_id", "vector", target, classes, growth, params["seed"]))


def saved_forest(spark: SparkSession, folder: str, fit: Callable[[], tuple[Forest, dict]]) -> Forest:
    """The forest saved in `folder`; if there is none, `fit` makes it and it is saved with its parameters."""
    if not saved_output_exists(spark, folder):
        forest, params = fit()
        node_table(spark, forest.trees).write.mode("overwrite").parquet(f"{folder}/nodes")
        setting = spark.createDataFrame([(forest.features, forest.medians, json.dumps(params))], "features array<string>, medians array<double>, params string")
        setting.coalesce(1).write.mode("overwrite").json(f"{folder}/setting")
        mark_complete(spark, folder)
    setting = spark.read.schema("features array<string>, medians array<double>").json(f"{folder}/setting").first()
    return Forest(setting.features, setting.medians, trees_of(spark.read.parquet(f"{folder}/nodes")))


def _best_leaf_rows(train: DataFrame) -> int:
    """Rows per leaf with the least error of a small forest on three folds of the training rows."""
    rows = train.withColumn("_fold", F.pmod(F.xxhash64("track_id", F.lit("leaf")), F.lit(3)))

    def error(leaf_rows: int, fold: int) -> float:
        forest = fit_forest(rows.filter(F.col("_fold") != fold), {**FOREST_PARAMS, "numTrees": 30, "minInstancesPerNode": leaf_rows})
        held = forest.predictions(rows.filter(F.col("_fold") == fold), ["popularity"])
        return held.agg(F.sum(F.pow(F.col("popularity") - F.col("prediction"), 2))).first()[0] or 0.0

    jobs = [(leaf_rows, fold) for leaf_rows in FOREST_LEAF_ROWS for fold in range(3)]
    errors = _run_concurrently([lambda job=job: error(*job) for job in jobs], CONCURRENT_SMALL_FITS)
    return min(FOREST_LEAF_ROWS, key=lambda n: sum(e for (leaf_rows, _), e in zip(jobs, errors) if leaf_rows == n))


def popularity_forest_folder(spark: SparkSession, tables_dir: str) -> str:
    return model_folder(spark, "popularity_forest", tables_dir, {**FOREST_PARAMS, "leaf_rows": FOREST_LEAF_ROWS})


def popularity_forest(spark: SparkSession, tables_dir: str, train: DataFrame) -> Forest:
    """The saved forest, or one fitted on `train` and saved with its parameters."""

    def fit() -> tuple[Forest, dict]:
        params = {**FOREST_PARAMS, "minInstancesPerNode": _best_leaf_rows(train)}
        return fit_forest(train, params), params

    return saved_forest(spark, popularity_forest_folder(spark, tables_dir), fit)


def feature_vector(features: list[str]) -> F.Column:
    """The features as one array; missing ones are NaN."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in features])


def saved_boosters(spark: SparkSession, folder: str, fit: Callable[[], tuple[DataFrame, boosting.Setting]]) -> list[boosting.Booster]:
    """The boosters saved in `folder`; if there are none, `fit` makes them and they are saved with their setting."""
    if not saved_output_exists(spark, folder):
        nodes, setting = fit()
        nodes.write.mode("overwrite").parquet(f"{folder}/nodes")
        spark.createDataFrame([asdict(setting)]).coalesce(1).write.mode("overwrite").json(f"{folder}/setting")
        mark_complete(spark, folder)
    return boosting.boosters(spark.read.parquet(f"{folder}/nodes"))


def popularity_booster(spark: SparkSession, tables_dir: str, train: DataFrame) -> boosting.Booster:
    """The saved boosted model, or one fitted on `train` and saved."""

    def fit() -> tuple[DataFrame, boosting.Setting]:
        x, y = boosting.training_sample(train.withColumn("_v", feature_vector(POPULARITY_FEATURES)), "track_id", "_v", "popularity")
        setting = boosting.best_setting(spark, x, y, BOOSTED_SETTINGS)
        return boosting.fit_boosters(spark, x, [y], setting), setting

    params = [boosting.MAX_ROWS, *map(asdict, BOOSTED_SETTINGS)]
    return saved_boosters(spark, model_folder(spark, "popularity_boosted", tables_dir, params), fit)[0]


def popularity_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest and boosted-tree models of popularity: test RMSE, MAE, R-squared and test size.

    How cautiously each model learns is chosen on folds of the training rows;
    test rows only score the two models.
    """
    rows, train = popularity_rows(spark, tables_dir)
    test = rows.filter(F.col("split") == "test")
    forest = popularity_forest(spark, tables_dir, train).predictions(test, ["popularity"]).select("popularity", "prediction")
    booster = popularity_booster(spark, tables_dir, train)
    boosted = boosting.boosted_scores(test.withColumn("_v", feature_vector(POPULARITY_FEATURES)), [F.col("popularity")], "_v", [booster])
    both = forest.withColumn("model", F.lit("forest")).unionByName(boosted.select("popularity", F.col("scores")[0].alias("prediction"), F.lit("boosted").alias("model")))
    scores = E.regression_scores(both, "popularity", "prediction", ["model"]).withColumn("n_test", F.col("n").cast("double"))
    return scores.unpivot(["model"], ["rmse", "mae", "r2", "n_test"], "metric", "value")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked impurity importances of the popularity forest and the macro-genre forest."""
    forest = popularity_forest(spark, tables_dir, popularity_rows(spark, tables_dir)[1])
    rows = [("forest", f, float(v)) for f, v in zip(forest.features, importances(forest.trees, len(forest.features)))]
    macro, _ = macro_forest(spark, tables_dir)
    rows += [("macro_forest", f, float(v)) for f, v in zip(macro.features, importances(macro.trees, len(macro.features)))]
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int")).select("model", "rank", "feature", "importance")


GENRE_FEATURES = [*TREE_FEATURES, *LOG_FEATURES]
MACRO_FOREST_PARAMS = {"numTrees": 300, "maxDepth": 30, "minInstancesPerNode": 20, "seed": 42}


def genre_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the genre models, split inside each macro-genre."""
    return stratified_three_way(_as_double(_model(spark, tables_dir), GENRE_FEATURES), "track_id", "macro_genre")


def genre_forest(rows: DataFrame, label: str, params: dict, path: str) -> PipelineModel:
    """A forest of `label` fitted on all rows but test rows, or the one saved at `path`."""
    pipe = Pipeline(stages=[
        StringIndexer(inputCol=label, outputCol="_label", stringOrderType="alphabetAsc"),
        *_imputed_assembler(GENRE_FEATURES),
        RandomForestClassifier(featuresCol="_x", labelCol="_label", **params, **GROWTH),
    ])
    return fit_or_load(pipe, rows.filter(F.col("split") != "test"), path)


def macro_forest(spark: SparkSession, tables_dir: str, rows: DataFrame | None = None, params: dict = MACRO_FOREST_PARAMS) -> tuple[Forest, list[str]]:
    """The saved forest of macro-genre, or one fitted on all `rows` but test rows, and its genres in sorted order."""
    train = (genre_rows(spark, tables_dir) if rows is None else rows).filter(F.col("split") != "test")
    genres = sorted(r[0] for r in train.select("macro_genre").distinct().collect())

    def fit() -> tuple[Forest, dict]:
        labelled = train.withColumn("_label", F.array_position(F.lit(genres), F.col("macro_genre")) - 1)
        return fit_forest(spread(labelled), params, GENRE_FEATURES, "_label", len(genres)), params

    return saved_forest(spark, model_folder(spark, "macro_forest", tables_dir, params), fit), genres


def _labelled_rows(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Feature arrays with the number of each row's macro-genre, computed once, and the genres in sorted order."""
    rows = spread(rows.drop("_x"))
    indexer = StringIndexer(inputCol="macro_genre", outputCol="_label", stringOrderType="alphabetAsc").fit(rows)
    return indexer.transform(rows), indexer.labels


def _macro_f1(rows: DataFrame, models: list[Trees]) -> list[float]:
    """The macro-F1 of each of several single trees on the given rows, which are read once."""
    likeliest = [replace(t, value=t.value.argmax(axis=1)) for t in models]
    found = with_scores(rows, [F.col("_label")], "features", lambda: lambda x: np.stack([t.value[t.leaves(x)[:, 0]] for t in likeliest], axis=1).astype(np.float64))
    cells = found.select("_label", F.posexplode("scores").alias("model", "predicted")).groupBy("model", "_label", "predicted").agg(F.count("*").alias("n"))
    scores = {r["model"]: r["macro_f1"] for r in E.scores_of_counts(cells, ["model"], "_label", "predicted", "n").collect()}
    return [float(scores[i]) for i in range(len(models))]


def grid_search_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen Gini trees scored by validation macro-F1; the best is refitted on train plus
    validation and scored on test."""
    data, labels = _labelled_rows(_tree_classifier_rows(spark, tables_dir))
    part = lambda name: data.filter(F.col("split") == name)
    settings = [(min_leaf, depth) for min_leaf in (1, 5, 10, 20) for depth in (5, 10, 20, 30)]
    grow = lambda rows, min_leaf, depth: grow_trees(rows, "track_id", "features", "_label", len(labels), Growth(depth=depth, leaf_rows=min_leaf))
    models = _run_concurrently([lambda s=s: grow(part("train"), *s) for s in settings], CONCURRENT_SMALL_FITS)
    results = [(*s, f1) for s, f1 in zip(settings, _macro_f1(part("validation"), models))]
    best = sorted(results, key=lambda r: (-r[2], r[0], r[1]))[0]
    test_f1 = _macro_f1(part("test"), [grow(data.filter(F.col("split") != "test"), *best[:2])])[0]
    out = [(m, d, f, (m, d) == best[:2], test_f1 if (m, d) == best[:2] else None) for m, d, f in results]
    return spark.createDataFrame(
        out, "min_leaf int, depth int, validation_f1 double, chosen boolean, test_f1 double"
    )


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model by metric by validation scheme for popularity, with the winner per scheme."""
    from cadenza.plans import modelling

    pm = popularity_models(spark, tables_dir).groupBy("model").pivot("metric", ["rmse", "mae", "r2"]).agg(F.first("value"))
    rows = pm.select(F.lit("holdout").alias("scheme"), "model", "rmse", "mae", "r2")
    lin = modelling.popularity_linear(spark, tables_dir).filter(F.col("term").startswith("test_"))
    lin = lin.groupBy().pivot("term", ["test_rmse", "test_mae", "test_r2"]).agg(F.first("value"))
    rows = rows.unionByName(lin.select(F.lit("holdout").alias("scheme"), F.lit("linear").alias("model"),
                                       F.col("test_rmse").alias("rmse"), F.col("test_mae").alias("mae"), F.col("test_r2").alias("r2")))
    rep = modelling.repeated_holdout(spark, tables_dir).filter(F.col("repeat") == -1).groupBy().pivot(
        "metric", ["rmse", "mae", "r2"]).agg(F.first("value"))
    rows = rows.unionByName(rep.select(F.lit("repeated").alias("scheme"), F.lit("linear").alias("model"), "rmse", "mae", "r2"))
    cv = modelling.cross_val_predict(spark, tables_dir).select("rmse", "mae", "r2").limit(1)
    rows = rows.unionByName(cv.select(F.lit("cv").alias("scheme"), F.lit("linear").alias("model"), "rmse", "mae", "r2"))
    # a handful of rows
    w = Window.partitionBy("scheme").orderBy(F.col("r2").desc(), F.col("model"))
    return rows.withColumn("winner", F.row_number().over(w) == 1)


# ---------------------------------------------------------------- validation schemes

#: Single trees and logistic models are small, so more of them are fitted side by side than forests.
CONCURRENT_SMALL_FITS = 6


def _classifier_pipeline(kind: str, n_train: int) -> Pipeline:
    """Median imputation and standardisation fitted inside the training part, then the model."""
    from pyspark.ml.feature import Imputer, StandardScaler

    imputed = [f"_i_{c}" for c in AUDIO_FEATURES]
    stages = [
        Imputer(inputCols=AUDIO_FEATURES, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
    ]
    if kind == "tree":
        stages.append(DecisionTreeClassifier(featuresCol="_x", labelCol="_label", impurity="gini", maxDepth=30,
                                             minInstancesPerNode=20, maxBins=64, seed=0))
    else:
        stages.append(LogisticRegression(featuresCol="_x", labelCol="_label", family="multinomial",
                                         regParam=1.0 / max(n_train, 1), elasticNetParam=0.0,
                                         standardization=False, maxIter=200, tol=1e-8))
    return Pipeline(stages=stages)


def imputed_model_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tree and multinomial logistic genre models under hold-out, ten repeated 75/25 splits and
    five stratified folds, with imputation and scaling refitted in every training part."""
    from cadenza.functions.columns import seeded_hash
    from cadenza.operators.splits import folds

    base = _model(spark, tables_dir).select("track_id", "macro_genre", *AUDIO_FEATURES)
    indexer = StringIndexer(inputCol="macro_genre", outputCol="_label", stringOrderType="alphabetAsc").fit(base)
    data = indexer.transform(base)
    strat = stratified_three_way(data, "track_id", "macro_genre")
    data = folds(strat, "track_id", 5, stratum="macro_genre", out="strat_fold")
    data = cut_lineage(data.select("track_id", "_label", "split", "strat_fold", *AUDIO_FEATURES))
    # (scheme, repeat, test rows); the folds' predictions are pooled into one repeat
    parts = [("holdout", 0, F.col("split") == "test")]
    parts += [("repeated", s, seeded_hash(s, "track_id") < 1073741824) for s in range(10)]
    parts += [("cv", 0, F.col("strat_fold") == f) for f in range(5)]

    def job(kind: str, scheme: str, repeat: int, is_test: F.Column):
        def run():
            train = data.filter(~is_test)
            pred = _classifier_pipeline(kind, train.count()).fit(train).transform(data.filter(is_test))
            # one row per pair of genres at most
            cells = pred.groupBy("_label", "prediction").count().collect()
            return [(kind, scheme, repeat, r["_label"], r["prediction"], r["count"]) for r in cells]
        return run

    jobs = [job(kind, *part) for kind in ("tree", "logistic") for part in parts]
    cells = [c for found in _run_concurrently(jobs, CONCURRENT_SMALL_FITS) for c in found]
    counts = spark.createDataFrame(cells, "model string, scheme string, repeat int, actual double, predicted double, n long")
    scores = E.scores_of_counts(counts, ["model", "scheme", "repeat"], "actual", "predicted", "n")
    long = scores.unpivot(["model", "scheme", "repeat"], ["accuracy", "macro_f1", "kappa"], "metric", "value")
    return long.groupBy("model", "scheme", "metric").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"), F.count("*").cast("int").alias("repeats")
    )


# ---------------------------------------------------------------- cost-complexity pruning


def _pruned_summary(tree: Trees, alpha: float) -> tuple[int, int, str | None, float]:
    """Nodes, leaves, root feature and training macro-F1 after cost-complexity pruning of a fitted tree.

    Node risk is Gini impurity x rows / all rows. From the bottom up, a branch
    is collapsed where that adds at most `alpha` of risk per removed leaf. This
    gives the tree that cutting the weakest link again and again ends with.
    """
    counts = np.rint(tree.value * tree.rows[:, None])
    root = int(tree.root[0])
    risk = ((tree.rows - (counts**2).sum(axis=1) / np.maximum(tree.rows, 1)) / max(1, tree.rows[root])).tolist()
    left, right = tree.left.tolist(), tree.right.tolist()
    below, size = list(risk), [1] * len(left)
    for node in tree.parents_last().tolist():
        branch, leaves = below[left[node]] + below[right[node]], size[left[node]] + size[right[node]]
        if risk[node] - branch > alpha * (leaves - 1):
            below[node], size[node] = branch, leaves
    ends, stack = [], [root]
    while stack:
        node = stack.pop()
        if size[node] == 1:
            ends.append(node)
        else:
            stack += [left[node], right[node]]
    found = counts[ends]
    predicted = np.eye(found.shape[1])[found.argmax(axis=1)]
    right_ones, both = (found * predicted).sum(axis=0), found.sum(axis=0) + found.sum(axis=1) @ predicted
    f1 = 2 * right_ones[both > 0] / both[both > 0]
    root_feature = AUDIO_FEATURES[tree.feature[root]] if size[root] > 1 else None
    return 2 * len(ends) - 1, len(ends), root_feature, float(f1.mean()) if len(f1) else 0.0


def tree_complexity_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tree size, root feature and training macro-F1 for leaf sizes 1, 5, 10, 20 and pruning alphas.

    Each tree is saved as a table of its nodes with their class shares; pruning
    works on those nodes alone.
    """
    data, labels = _labelled_rows(_vector_rows(spark, tables_dir))

    def job(min_leaf: int):
        def run():
            tree = without_idle_cuts(grow_trees(data, "track_id", "features", "_label", len(labels), Growth(leaf_rows=min_leaf)))
            folder = model_folder(spark, "complexity_tree", tables_dir, {"min_leaf": min_leaf})
            node_table(spark, tree).write.mode("overwrite").parquet(f"{folder}/nodes")
            return tree
        return run

    sizes = (1, 5, 10, 20)
    trees = dict(zip(sizes, _run_concurrently([job(n) for n in sizes], CONCURRENT_SMALL_FITS)))
    settings = [(1, 0.0), (5, 0.0), (10, 0.0), (20, 0.0), (1, 0.001), (1, 0.01), (1, 0.05)]
    out = [(min_leaf, alpha, *_pruned_summary(trees[min_leaf], alpha)) for min_leaf, alpha in settings]
    return spark.createDataFrame(
        out, "min_leaf int, alpha double, nodes bigint, leaves bigint, root_feature string, train_macro_f1 double"
    )


# ---------------------------------------------------------------- training-size sweeps


SWEEP_SHARES = (0.5, 0.6, 0.7, 0.8, 0.9)
CURVE_SIZES = (0.10, 0.25, 0.40, 0.55, 0.70, 0.85, 1.00)
CURVE_FOLDS = 3
CONCURRENT_FITS = 2


def _encoded_fit_rows(rows: DataFrame, train: F.Column) -> tuple[DataFrame, DataFrame]:
    """Train and other rows, with the genre encoding fitted on the train rows only."""
    from cadenza.plans.modelling import TARGET, apply_target_encoding, target_encoding

    enc = target_encoding(rows.filter(train), "track_genre", TARGET)
    coded = _as_double(apply_target_encoding(rows, enc, "track_genre", "genre_encoded"), POPULARITY_FEATURES)
    return coded.filter(train), coded.filter(~train)


def _run_concurrently(jobs: list, workers: int) -> list:
    """Run independent fitting jobs from a few driver threads so their Spark jobs overlap."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        return list(pool.map(lambda job: job(), jobs))


def train_fraction_sweep(spark: SparkSession, tables_dir: str, forest_params: dict | None = None,
                         workers: int = CONCURRENT_FITS) -> DataFrame:
    """Test R-squared of the popularity forest for train shares 0.5 to 0.9.

    Inside each popularity quintile bin, rows in hash order take the first
    round(share m) places as train and the rest as test, so every share keeps
    the popularity distribution of the whole table on both sides.
    """
    from cadenza.operators.profiling import quantile_bins
    from cadenza.operators.splits import hash_rank, with_hash

    params = forest_params or FOREST_PARAMS
    model = _model(spark, tables_dir)
    binned = quantile_bins(model, "popularity", 5)
    ranked = hash_rank(with_hash(binned, "track_id"), ["bin"], "h", "track_id")
    sizes = ranked.groupBy("bin").agg(F.count("*").alias("_m"))
    rows = cut_lineage(ranked.join(sizes, "bin"))

    def job(share: float):
        def run():
            train, test = _encoded_fit_rows(rows, F.col("number") <= F.floor(share * F.col("_m") + 0.5))
            fitted = fit_forest(spread(train), params)
            s = E.regression_scores(fitted.predictions(test, ["popularity"]), "popularity", "prediction").first()
            return share, train.count(), int(s["n"]), float(s["r2"])
        return run

    out = _run_concurrently([job(s) for s in SWEEP_SHARES], workers)
    return spark.createDataFrame(out, "train_share double, train_rows bigint, test_rows bigint, test_r2 double")


def learning_curve(spark: SparkSession, tables_dir: str, forest_params: dict | None = None,
                   workers: int = CONCURRENT_FITS) -> DataFrame:
    """Train and validation R-squared of the popularity forest at seven training sizes over three folds.

    The hold-out's train rows are dealt into three folds in hash order. At each
    size a fold trains on that share of its own training rows, in hash order,
    so the rows are nested as the size grows and all take part at 1.0. `rows`
    is the mean over the folds.
    """
    from cadenza.operators.splits import folds, hash_rank

    params = forest_params or FOREST_PARAMS
    model = holdout(_model(spark, tables_dir), "track_id").filter(F.col("split") == "train")
    train_rows = cut_lineage(folds(model, "track_id", CURVE_FOLDS, out="_vfold"))
    # each row is a training row of the folds it does not validate
    member = train_rows.withColumn("cv_fold", F.explode(F.filter(
        F.array(*[F.lit(f) for f in range(CURVE_FOLDS)]), lambda f: f != F.col("_vfold"))))
    ranked = cut_lineage(hash_rank(member, ["cv_fold"], "h", "track_id", "_pos"))
    sizes = {r["cv_fold"]: r["count"] for r in ranked.groupBy("cv_fold").count().collect()}

    def job(size: float, fold: int):
        def run():
            n = int(size * sizes[fold] + 0.5)
            fit_rows = ranked.filter((F.col("cv_fold") == fold) & (F.col("_pos") <= n)).drop("cv_fold", "_pos")
            both = fit_rows.withColumn("_fit", F.lit(True)).unionByName(
                train_rows.filter(F.col("_vfold") == fold).withColumn("_fit", F.lit(False)))
            train, valid = _encoded_fit_rows(both, F.col("_fit"))
            train = spread(train)
            fitted = fit_forest(train, params)
            tr = E.regression_scores(fitted.predictions(train, ["popularity"]), "popularity", "prediction").first()
            va = E.regression_scores(fitted.predictions(valid, ["popularity"]), "popularity", "prediction").first()
            return size, fold, n, float(tr["r2"]), float(va["r2"])
        return run

    out = _run_concurrently([job(s, f) for s in CURVE_SIZES for f in range(CURVE_FOLDS)], workers)
    per_fold = spark.createDataFrame(out, "size double, fold int, rows bigint, train_r2 double, validation_r2 double")
    return per_fold.groupBy("size").agg(
        F.round(F.avg("rows")).cast("long").alias("rows"),
        F.avg("train_r2").alias("train_r2_mean"), F.stddev_samp("train_r2").alias("train_r2_sd"),
        F.avg("validation_r2").alias("validation_r2_mean"), F.stddev_samp("validation_r2").alias("validation_r2_sd"),
    )
