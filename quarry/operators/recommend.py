"""Matrix-factorisation recommender on Spark ML's alternating least squares."""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.evaluation import prediction_errors
from quarry.operators.top_products import best_products, placed
from quarry.session import checkpoint_dir, materialize

DEFAULT_SEED = 42
# User and item blocks of a fit. A fit's result depends on it, so it follows neither data nor cluster;
# raise it so that a block's ratings and factors fit a task's memory.
DEFAULT_BLOCKS = 10
# Ratings whose terms are held at once, about 100 numbers each.
_RATINGS_AT_ONCE = 4_096
# Stands for a null user id while rows are sorted by user; smaller than any real one.
_NO_USER = -(1 << 40)


@dataclass(frozen=True)
class AlsSettings:
    rank: int = 12
    reg_param: float = 0.1
    max_iter: int = 10


def fit_als(train: DataFrame, settings: AlsSettings = AlsSettings(), seed: int = DEFAULT_SEED,
            blocks: int = DEFAULT_BLOCKS) -> ALSModel:
    """Fit explicit-feedback ALS on ``(user_id, product_id, rating)``.

    Factor RDDs are checkpointed every 10 iterations into the session's
    checkpoint folder, which bounds lineage for long fits. ``blocks`` sets the
    user and item block counts; the same data, seed and blocks give the same model.
    """
    spark = train.sparkSession
    checkpoint_dir(spark)
    als = ALS(
        rank=settings.rank,
        maxIter=settings.max_iter,
        regParam=settings.reg_param,
        userCol="user_id",
        itemCol="product_id",
        ratingCol="rating",
        implicitPrefs=False,
        nonnegative=False,
        coldStartStrategy="drop",
        seed=seed,
        checkpointInterval=10,
    )
    als = als.setNumUserBlocks(blocks).setNumItemBlocks(blocks)
    return als.fit(train.select("user_id", "product_id", "rating"))


def factors(model: ALSModel) -> DataFrame:
    """``(kind, id, features)`` for every user and product of the training data."""
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("int"), "features")
    products = model.itemFactors.select(F.lit("product").alias("kind"), F.col("id").cast("int"), "features")
    return users.unionByName(products)


def predict(model: ALSModel, rows: DataFrame) -> DataFrame:
    """Add ``prediction`` (the factor dot product, unclipped); unseen users or products give no row."""
    return model.transform(rows).where(F.col("prediction").isNotNull() & ~F.isnan("prediction"))


def grid(ranks: Sequence[int] = (6, 18), reg_params: Sequence[float] = (0.1, 10.0),
         max_iters: Sequence[int] = (5, 20)) -> list[AlsSettings]:
    """Candidate settings, iterations varying fastest, then regularisation, then rank."""
    return [AlsSettings(r, l, i) for r, l, i in itertools.product(ranks, reg_params, max_iters)]


def grid_search(train: DataFrame, validation: DataFrame, candidates: Sequence[AlsSettings],
                seed: int = DEFAULT_SEED, parallelism: int = 4,
                blocks: int = DEFAULT_BLOCKS) -> tuple[DataFrame, ALSModel | None, int | None]:
    """Fit every candidate on ``train`` and score ``validation``.

    Returns ``(metrics, best_model, best_index)``; metrics has one row per
    candidate. The best model has the smallest finite rmse (earliest on
    ties) and is kept, not refitted. Up to ``parallelism`` candidates are
    fitted at once from driver threads, as Spark ML's tuning estimators do,
    so small fits share the cluster instead of leaving it idle. Callers
    should persist both inputs.
    """
    spark = train.sparkSession

    def evaluate(index_and_settings):
        index, s = index_and_settings
        model = fit_als(train, s, seed, blocks)
        m = prediction_errors(predict(model, validation)).first()
        row = (index, s.rank, float(s.reg_param), s.max_iter, int(m["n_scored"]), m["mae"], m["rmse"])
        return row, model

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(evaluate, enumerate(candidates)))
    rows = [row for row, _ in results]
    best, best_rmse, best_index = None, None, None
    for (index, *_rest, rmse), (_, model) in zip(rows, results):
        if rmse is not None and rmse == rmse and (best_rmse is None or rmse < best_rmse):
            best, best_rmse, best_index = model, rmse, index
    metrics = spark.createDataFrame(
        rows,
        "candidate int, rank int, reg_param double, max_iter int, n_scored bigint, mae double, rmse double",
    )
    return metrics, best, best_index


def top_products_per_user(model: ALSModel, train: DataFrame, k: int = 10) -> DataFrame:
    """For each training user, the k best-scoring training products the user has not rated.

    Equal scores are listed by product id.
    """
    return materialize(best_products(model.userFactors, model.itemFactors, train, k), name="recommendations")


def features_of_new_users(products: DataFrame, ratings: DataFrame, reg_param: float = 0.1) -> DataFrame:
    """``(id, features, known_ratings)`` of users from their ratings and fixed product factors, without a fit.

    ``products`` has ``(id, features)``. A user's features minimise the squared
    errors over their n ratings plus ``reg_param`` x n times their own squared
    length, which is what a fit solves for each user. A user's ratings are
    added up in one fixed order, so users with equal ratings get equal
    features. Ratings of other products are left out, and so are users with no
    other ratings.
    """
    first = products.select(F.size("features")).first()
    if first is None:
        return products.sparkSession.createDataFrame([], "id int, features array<float>, known_ratings bigint")
    rank = first[0]
    upper = np.triu_indices(rank)
    rated = ratings.join(products.select(F.col("id").alias("product_id"), "features"), "product_id")
    rated = rated.select(
        F.coalesce(F.col("user_id").cast("long"), F.lit(_NO_USER)).alias("user_id"), "product_id",
        F.coalesce(F.col("rating").cast("double"), F.lit(0.0)).alias("rating"), "features",
    )
    spark = products.sparkSession
    # A fixed number of partitions: the rows are few bytes but much work.
    dealt = rated.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "user_id")

    def solved(ids: np.ndarray, totals: np.ndarray) -> pa.RecordBatch:
        known = totals[:, 0]
        left = np.zeros((len(ids), rank, rank))
        left[:, upper[0], upper[1]] = left[:, upper[1], upper[0]] = totals[:, 1:-rank]
        left += reg_param * known[:, None, None] * np.eye(rank)
        features = np.linalg.solve(left, totals[:, -rank:, None])[:, :, 0].astype(np.float32)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * rank, pa.int32()), pa.array(features.ravel()))
        users = pa.array(ids, mask=ids == _NO_USER).cast(pa.int32())
        return pa.RecordBatch.from_arrays([users, lists, pa.array(known.astype(np.int64))], ["id", "features", "known_ratings"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last user of a batch may go on in the next one.
        ids, totals = np.zeros(0, np.int64), np.zeros((0, 1 + len(upper[0]) + rank))
        for whole in batches:
            for start in range(0, len(whole), _RATINGS_AT_ONCE):
                batch = whole.slice(start, _RATINGS_AT_ONCE)
                f = batch.column("features").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, rank)
                rating = batch.column("rating").to_numpy(zero_copy_only=False)[:, None]
                terms = np.concatenate([totals, np.concatenate([np.ones_like(rating), f[:, upper[0]] * f[:, upper[1]], rating * f], axis=1)])
                ids, row = np.unique(np.concatenate([ids, batch.column("user_id").to_numpy()]), return_inverse=True)
                width = terms.shape[1]
                # Adds one row after the other, so that sums do not depend on where a batch ends.
                totals = np.bincount((row[:, None] * width + np.arange(width)).ravel(), terms.ravel()).reshape(-1, width)
                if len(ids) > 1:
                    yield solved(ids[:-1], totals[:-1])
                    ids, totals = ids[-1:], totals[-1:]
        if len(ids):
            yield solved(ids, totals)

    ordered = dealt.sortWithinPartitions("user_id", "product_id", "rating")
    return ordered.mapInArrow(solve, "id int, features array<float>, known_ratings bigint")


def recommend_to_new_users(model: ALSModel, ratings: DataFrame, k: int = 10, reg_param: float = 0.1) -> DataFrame:
    """The k best products for users whom the model does not know, from their few ``ratings``.

    Gives ``(user_id, rank, known_ratings, product_id, score)``. Products that
    a user has rated are left out, and so are users who rated no product of
    the model.
    """
    users = materialize(features_of_new_users(model.itemFactors, ratings, reg_param), name="new-users")
    known = ratings.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    lists = best_products(users, model.itemFactors, known, k)
    counts = users.select(F.col("id").alias("user_id"), "known_ratings")
    return lists.join(counts, "user_id").select("user_id", "rank", "known_ratings", "product_id", "score")


def popular_ranks(train: DataFrame) -> DataFrame:
    """``(product_id, place)``: products by their number of ratings, the smaller id first among equals, from 1."""
    counts = train.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return placed(counts, F.desc("n"), F.asc("product_id")).select("product_id", "place")


def recommendation_hits(labelled: DataFrame, lists: DataFrame, k: int = 10) -> DataFrame:
    """How many later ratings the users' ``lists`` contain, against lists of the most rated products.

    A target is a (user, product) pair of the validation split that is new to
    the user, while train has both. Every user's popular list holds the k most
    rated products that the user has not rated. It is never built: a target is
    in it if fewer than k products that are rated more are new to the user.
    """
    train = labelled.where(F.col("split") == "train").select("user_id", "product_id")
    seen = train.distinct()
    places = materialize(popular_ranks(train), name="places")
    targets = labelled.where(F.col("split") == "validation").select("user_id", "product_id").distinct()
    targets = targets.join(seen, ["user_id", "product_id"], "left_anti").join(seen.select("user_id").distinct(), "user_id", "left_semi")
    rows = seen.withColumn("target", F.lit(0)).unionByName(targets.withColumn("target", F.lit(1))).join(places, "product_id")
    earlier = Window.partitionBy("user_id").orderBy("place")
    new_before = F.col("place") - 1 - F.sum(1 - F.col("target")).over(earlier)
    marked = rows.withColumn("popular", (new_before < k).cast("long")).where("target = 1")
    listed = lists.select("user_id", "product_id", F.lit(1).alias("listed"))
    n = F.count(F.lit(1))
    hits, popular = (F.coalesce(F.sum(c), F.lit(0)).cast("long") for c in ("listed", "popular"))
    return marked.join(listed, ["user_id", "product_id"], "left").agg(
        F.countDistinct("user_id").alias("n_users"), n.alias("n_targets"), hits.alias("hits"), popular.alias("popular_hits"),
        F.when(n > 0, hits / n).alias("recall"), F.when(n > 0, popular / n).alias("popular_recall"),
    )
