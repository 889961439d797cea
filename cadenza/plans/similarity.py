"""Item-to-item similarity, stated-preference matching and label geometry in feature space.

Neighbour lists come from the blocked exact search of
`cadenza.operators.neighbours`; label statistics (centroids, scatter,
principal components) are grouped aggregates over the feature catalogue.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import evaluation as E
from cadenza.operators.neighbours import nearest_neighbours
from cadenza.plans.catalogue import recommendation_catalogue, standardise
from cadenza.session import attach_row
from cadenza.sources.tables import AUDIO_FEATURES, read_table

DIM = len(AUDIO_FEATURES)
# Defaults for a stated preference, in feature order: danceability, energy,
# loudness, speechiness, acousticness, instrumentalness, liveness, valence, tempo.
PREFERENCE_DEFAULTS = [0.5, 0.5, -8.0, 0.1, 0.3, 0.05, 0.15, 0.5, 120.0]


def similar_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest other tracks of every catalogue track by cosine similarity."""
    catalog, _ = recommendation_catalogue(spark, tables_dir)
    return _similar(catalog, None)


def _similar(catalog: DataFrame, block: list[str] | None, approximate: bool = False, k: int = 10) -> DataFrame:
    items = catalog.select(F.col("track_id").alias("item"), "features", *(block or []))
    seeds = catalog.select(F.col("track_id").alias("seed_id"), "features", *(block or []))
    found = nearest_neighbours(
        seeds.withColumn("item", F.col("seed_id")),
        items,
        k,
        query_id="seed_id",
        item_id="item",
        block=block,
        exclude_self=True,
        approximate=approximate,
        max_rounds=2 if approximate else 8,
    )
    return found.select("seed_id", "rank", F.col("item").alias("track_id"), "similarity")


def similar_tracks_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate ten nearest tracks: a single radius doubling, then whatever was found.

    Seeds finished within the first two radii are exact; the others keep the
    candidates inside the second radius (each similarity is exact), and seeds
    with none there fall back to the exhaustive search, so every seed gets rows.
    """
    catalog, _ = recommendation_catalogue(spark, tables_dir)
    return _similar(catalog, None, approximate=True)


def similar_in_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest tracks inside the seed's macro-genre; the global list when the genre is too small."""
    catalog, _ = recommendation_catalogue(spark, tables_dir)
    return genre_or_global(catalog)


def genre_or_global(catalog: DataFrame, k: int = 10) -> DataFrame:
    sizes = catalog.groupBy("macro_genre").agg(F.count("*").alias("_size"))
    tagged = catalog.join(sizes, "macro_genre")
    big = tagged.filter(F.col("_size") - 1 >= k).drop("_size")
    small = tagged.filter(F.col("_size") - 1 < k).drop("_size")
    in_genre = _similar_pool(big, big, ["macro_genre"], k).withColumn("pool", F.lit("genre"))
    fallback = _similar_pool(small, catalog, None, k).withColumn("pool", F.lit("global"))
    return in_genre.unionByName(fallback)


def _similar_pool(seeds: DataFrame, pool: DataFrame, block: list[str] | None, k: int) -> DataFrame:
    q = seeds.select(F.col("track_id").alias("seed_id"), "features", *(block or []))
    it = pool.select(F.col("track_id").alias("item"), "features", *(block or []))
    found = nearest_neighbours(
        q.withColumn("item", F.col("seed_id")), it, k, query_id="seed_id", item_id="item", block=block,
        exclude_self=True,
    )
    return found.select("seed_id", "rank", F.col("item").alias("track_id"), "similarity")


def evaluate_similar_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre coherence, artist diversity, popularity and intra-list diversity of both list kinds."""
    from cadenza.plans.recommend import list_diversity

    catalog, _ = recommendation_catalogue(spark, tables_dir)
    lists = _similar(catalog, None).withColumn("method", F.lit("global")).unionByName(
        genre_or_global(catalog).drop("pool").withColumn("method", F.lit("genre"))
    )
    return evaluate_lists(lists, catalog, list_diversity)


def evaluate_lists(lists: DataFrame, catalog: DataFrame, list_diversity) -> DataFrame:
    """Per-seed scores averaged per method; coverage is the share of seeds with a list."""
    meta = catalog.select("track_id", "macro_genre", "artists", "popularity")
    seeds = catalog.select(F.col("track_id").alias("seed_id"), F.col("macro_genre").alias("seed_genre"))
    rows = lists.join(meta, "track_id").join(seeds, "seed_id")
    per_seed = rows.groupBy("method", "seed_id").agg(
        F.avg((F.col("macro_genre") == F.col("seed_genre")).cast("double")).alias("genre_coherence"),
        (F.count_distinct("artists") / F.count("*")).alias("artist_diversity"),
        F.avg("popularity").alias("popularity"),
    )
    intra = list_diversity(lists, catalog, ["method", "seed_id"]).select("method", "seed_id", "diversity")
    per_seed = per_seed.join(intra, ["method", "seed_id"])
    n_seeds = catalog.agg(F.count("*").alias("seeds"))
    agg = per_seed.groupBy("method").agg(
        F.count("*").alias("_with"),
        F.avg("genre_coherence").alias("genre_coherence"),
        F.avg("artist_diversity").alias("artist_diversity"),
        F.avg("popularity").alias("mean_popularity"),
        F.avg("diversity").alias("intra_list_diversity"),
    )
    return attach_row(agg, n_seeds).select(
        "method", "seeds", (F.col("_with") / F.col("seeds")).alias("coverage"),
        "genre_coherence", "artist_diversity", "mean_popularity", "intra_list_diversity",
    )


def match_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most similar tracks to each stated preference, inside the requested macro-genre if it exists."""
    catalog, stats = recommendation_catalogue(spark, tables_dir)
    req = read_table(spark, tables_dir, "taste_requests")
    filled = req.select(
        "request_id",
        "genre_filter",
        *[F.coalesce(F.col(c), F.lit(d)).alias(c) for c, d in zip(AUDIO_FEATURES, PREFERENCE_DEFAULTS)],
    )
    q = standardise(filled, stats, AUDIO_FEATURES, "features")
    genres = catalog.select(F.col("macro_genre").alias("genre_filter")).distinct()
    in_genre = q.join(genres, "genre_filter", "left_semi").withColumnRenamed("genre_filter", "macro_genre")
    anywhere = q.join(genres, "genre_filter", "left_anti")
    items = catalog.select("track_id", "macro_genre", "features")
    a = nearest_neighbours(in_genre, items, 10, query_id="request_id", item_id="track_id", block=["macro_genre"])
    b = nearest_neighbours(anywhere, items, 10, query_id="request_id", item_id="track_id")
    return a.unionByName(b).join(items.select("track_id", "macro_genre"), "track_id").select(
        "request_id", "rank", "track_id", "macro_genre", "similarity"
    )


# ---------------------------------------------------------------- label geometry


def label_centroids(catalog: DataFrame, label: str = "macro_genre") -> DataFrame:
    """Mean vector and size of each label."""
    return catalog.groupBy(label).agg(
        F.count("*").alias("size"),
        F.array(*[F.avg(F.col("features")[i]) for i in range(DIM)]).alias("centroid"),
    )


def _dist(a, b) -> F.Column:
    return F.sqrt(sum((a[i] - b[i]) * (a[i] - b[i]) for i in range(DIM)))


def nearest_centroid(catalog: DataFrame, label: str = "macro_genre") -> DataFrame:
    """Each row's nearest label centroid; ties to the label that sorts first.

    The centroid table has one row per label, so it is gathered into one
    array row and attached to every track; distances are array expressions.
    """
    cents = label_centroids(catalog, label).agg(
        F.collect_list(F.struct(F.col(label).alias("label"), "centroid")).alias("_cents")
    )
    d = attach_row(catalog, cents).withColumn(
        "_best",
        F.array_min(
            F.transform("_cents", lambda c: F.struct(_dist(c["centroid"], F.col("features")).alias("d"), c["label"].alias("label")))
        ),
    )
    return d.select(
        "track_id", F.col(label).alias("macro_genre"), F.col("_best.label").alias("nearest_genre"),
        F.col("_best.d").alias("distance"),
    )


def nearest_centroid_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The macro-genre whose centroid is nearest to each track, beside its own label."""
    catalog, _ = recommendation_catalogue(spark, tables_dir)
    return nearest_centroid(catalog)


def davies_bouldin(catalog: DataFrame, label: str) -> DataFrame:
    """Scatter, worst ratio per label and the Davies-Bouldin index (repeated per row).

    Centroids and scatters are one row per label; the label-by-label table of
    ratios is a self-join of that small table.
    """
    cents = label_centroids(catalog, label)
    scat = catalog.join(cents.select(label, "centroid"), label).groupBy(label).agg(
        F.avg(_dist(F.col("features"), F.col("centroid"))).alias("scatter")
    )
    lab = cents.join(scat, label).select(label, "centroid", "scatter")
    a, b = lab.alias("a"), lab.alias("b")
    dij = _dist(F.col("a.centroid"), F.col("b.centroid"))
    pairs = a.join(b, F.col(f"a.{label}") != F.col(f"b.{label}")).select(
        F.col(f"a.{label}").alias(label),
        F.when(dij > 0, (F.col("a.scatter") + F.col("b.scatter")) / dij).alias("ratio"),
    )
    worst = pairs.groupBy(label).agg(F.max("ratio").alias("worst_ratio"))
    out = lab.join(worst, label, "left")
    index = out.agg(F.avg("worst_ratio").alias("davies_bouldin"))
    return attach_row(out, index).select(label, "scatter", "worst_ratio", "davies_bouldin")


def davies_bouldin_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Davies-Bouldin index of the macro-genre labelling in standardised feature space."""
    catalog, _ = recommendation_catalogue(spark, tables_dir)
    return davies_bouldin(catalog, "macro_genre")


def k_distance(spark: SparkSession, tables_dir: str, k: int = 5, q: float = 0.9) -> DataFrame:
    """Distance to the k-th nearest point counting the point itself, and its 90th percentile."""
    catalog, _ = recommendation_catalogue(spark, tables_dir)
    return k_distances(catalog, k, q)


def k_distances(catalog: DataFrame, k: int = 5, q: float = 0.9) -> DataFrame:
    pts = catalog.select(F.col("track_id").alias("seed"), F.col("track_id").alias("item"), "features")
    found = nearest_neighbours(
        pts, pts.select("item", "features"), k - 1, query_id="seed", item_id="item", metric="euclidean",
        exclude_self=True,
    )
    kth = found.filter(F.col("rank") == k - 1).select(F.col("seed").alias("track_id"), F.col("distance").alias("k_distance"))
    allp = catalog.select("track_id").join(kth, "track_id", "left")
    eps = allp.agg(F.percentile("k_distance", q).alias("eps_estimate"))
    return attach_row(allp, eps)


def pca_projection(spark: SparkSession, tables_dir: str, n_components: int = 3) -> DataFrame:
    """First principal components of the standardised features, with explained-variance ratios.

    The 9 x 9 covariance matrix is one aggregate; its eigen-decomposition is a
    fixed-size step, and the projection is a column expression per track.
    """
    catalog, _ = recommendation_catalogue(spark, tables_dir)
    return pca(catalog, n_components)


def pca(catalog: DataFrame, n_components: int = 3) -> DataFrame:
    f = [F.col("features")[i] for i in range(DIM)]
    moments = catalog.agg(
        F.count("*").alias("n"),
        *[F.avg(f[i]).alias(f"m{i}") for i in range(DIM)],
        *[F.covar_samp(f[i], f[j]).alias(f"c{i}_{j}") for i in range(DIM) for j in range(i, DIM)],
    ).collect()[0]
    cov = np.zeros((DIM, DIM))
    for i in range(DIM):
        for j in range(i, DIM):
            cov[i, j] = cov[j, i] = moments[f"c{i}_{j}"] or 0.0
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    trace = float(np.trace(cov))
    comps, ratios = [], []
    for idx in order[:n_components]:
        v = vecs[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append([float(x) for x in v])
        ratios.append(float(vals[idx]) / trace if trace else None)
    means = [moments[f"m{i}"] for i in range(DIM)]
    proj = [sum((f[i] - F.lit(means[i])) * F.lit(c[i]) for i in range(DIM)) for c in comps]
    return catalog.select(
        "track_id",
        *[p.alias(f"pc{n + 1}") for n, p in enumerate(proj)],
        *[F.lit(r).cast("double").alias(f"ratio{n + 1}") for n, r in enumerate(ratios)],
    )


# ---------------------------------------------------------------- sound against editorial labels


def _centroid_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog, _ = recommendation_catalogue(spark, tables_dir)
    return nearest_centroid(catalog)


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the nearest-centroid genre."""
    return E.class_report(_centroid_predictions(spark, tables_dir), "macro_genre", "nearest_genre").drop("_pred")


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, macro scores, weighted F1 and kappa of the nearest-centroid genre."""
    return E.classification_scores(_centroid_predictions(spark, tables_dir), "macro_genre", "nearest_genre")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled confusion counts of the nearest-centroid genre against the editorial genre."""
    return E.confusion_matrix(_centroid_predictions(spark, tables_dir), "macro_genre", "nearest_genre")
