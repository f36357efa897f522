"""Prediction joins, error metrics, the mean baseline and candidate selection.

The stand-in predictor (a product's mean training rating) gives these
operators exact expected values without fitting a model; the ALS jobs use
the same metric operators on model predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

# Ratings are centred on this value before squares are summed, to keep the
# one-pass variance formula well conditioned.
_CENTRE = 3.0


def product_train_means(labelled: DataFrame) -> DataFrame:
    """``(product_id, product_mean)`` over the ``train`` split."""
    train = labelled.where(F.col("split") == "train")
    return train.groupBy("product_id").agg(F.avg("rating").alias("product_mean"))


def stand_in_predictions(labelled: DataFrame, target: str = "validation") -> DataFrame:
    """Rows of split ``target`` whose product has train ratings, with ``prediction``.

    A pair rated k times gives k rows (one per observation). The means, one
    row per product, are written first: adaptive execution splits a hot
    product's rows only in a join with a table, not with an aggregation.
    """
    rows = labelled.where(F.col("split") == target)
    means = materialize(product_train_means(labelled), name="product-means")
    return rows.join(means, "product_id").select(
        "line_id", "user_id", "product_id", "rating", F.col("product_mean").alias("prediction")
    )


def _counted_predictions(labelled: DataFrame, target: str) -> DataFrame:
    """Predictions of :func:`stand_in_predictions` with ``n``, the rows per product and rating.

    Counting before the join leaves a hot product with as many rows as it has
    different ratings.
    """
    rows = labelled.where(F.col("split") == target).groupBy("product_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    return rows.join(product_train_means(labelled).withColumnRenamed("product_mean", "prediction"), "product_id")


def _counted_errors(error: Column) -> tuple[Column, Column]:
    """MAE and RMSE over rows that stand for ``n`` observations each; nulls when empty."""
    n = F.sum("n")
    return F.sum(F.abs(error) * F.col("n")) / n, F.sqrt(F.sum(error * error * F.col("n")) / n)


def stand_in_errors(labelled: DataFrame, target: str = "validation") -> DataFrame:
    """:func:`prediction_errors` of the stand-in predictor, without joining single rows."""
    mae, rmse = _counted_errors(F.col("prediction") - F.col("rating"))
    return _counted_predictions(labelled, target).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_scored"), mae.alias("mae"), rmse.alias("rmse")
    )


def legacy_pair_join(scored: DataFrame) -> DataFrame:
    """Join predictions to observations on (user, product) without de-duplicating.

    A pair with k scored observations yields k x k rows: each of its ratings
    paired with each of its k identical predictions. The multiplicity is
    expanded from a count rather than by a self-join.
    """
    k = scored.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("_k"))
    return (
        scored.join(k, ["user_id", "product_id"])
        .select("user_id", "product_id", "rating", "prediction", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("_i"))
        .drop("_i")
    )


def prediction_errors(scored: DataFrame) -> DataFrame:
    """``(n_scored, mae, rmse)`` of ``prediction`` against ``rating``; nulls when empty."""
    e = F.col("prediction").cast("double") - F.col("rating")
    return scored.agg(
        F.count(F.lit(1)).alias("n_scored"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse")
    )


def legacy_errors(scored: DataFrame, denominator: int) -> DataFrame:
    """Errors of the k x k join, sums divided by a fixed ``denominator``.

    Each pair contributes k times the sum of its k errors, so the k x k rows
    are never materialised: one partial aggregation per pair, then a total.
    """
    e = F.col("prediction").cast("double") - F.col("rating")
    pairs = scored.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("_k"), F.sum(F.abs(e)).alias("_ae"), F.sum(e * e).alias("_se")
    )
    return pairs.agg(
        F.coalesce(F.sum(F.col("_k") * F.col("_k")), F.lit(0)).cast("bigint").alias("n_joined"),
        F.lit(denominator).cast("bigint").alias("denominator"),
        (F.sum(F.col("_k") * F.col("_ae")) / F.lit(float(denominator))).alias("mae"),
        F.sqrt(F.sum(F.col("_k") * F.col("_se")) / F.lit(float(denominator))).alias("rmse"),
    )


def legacy_errors_over_split(labelled: DataFrame, target: str = "validation") -> DataFrame:
    """:func:`legacy_errors` with the whole ``target`` split as denominator, in one pass.

    Rows of the split are left-joined to the product train means; unscored
    rows count toward the denominator only.
    """
    rows = labelled.where(F.col("split") == target)
    means = materialize(product_train_means(labelled), name="product-means")
    # Dealt anew by pair, so that adaptive execution is free to split a hot product in the join.
    scored = rows.join(means, "product_id", "left").repartition("user_id", "product_id")
    e = F.col("product_mean") - F.col("rating")
    pairs = scored.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("product_mean").alias("_k"),
        F.sum(F.abs(e)).alias("_ae"),
        F.sum(e * e).alias("_se"),
    )
    totals = pairs.agg(
        F.coalesce(F.sum(F.col("_k") * F.col("_k")), F.lit(0)).cast("bigint").alias("n_joined"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("denominator"),
        F.sum(F.col("_k") * F.col("_ae")).alias("_ae"),
        F.sum(F.col("_k") * F.col("_se")).alias("_se"),
    )
    return totals.select(
        "n_joined",
        "denominator",
        F.try_divide(F.col("_ae"), F.col("denominator").cast("double")).alias("mae"),
        F.sqrt(F.try_divide(F.col("_se"), F.col("denominator").cast("double"))).alias("rmse"),
    )


def baseline_rmse(labelled: DataFrame, fit: Sequence[str] = ("train", "validation"), evaluate: str = "test") -> DataFrame:
    """RMSE of predicting the mean of the ``fit`` splits for every ``evaluate`` rating.

    One pass: the fit mean and the centred sums of the evaluated ratings are
    aggregated together, then combined as sum((r - m)^2) =
    S2 - 2 (m - c) S1 + n (m - c)^2 with d = r - c.
    """
    in_fit = F.col("split").isin(*fit)
    in_eval = F.col("split") == evaluate
    d = F.col("rating") - F.lit(_CENTRE)
    sums = labelled.agg(
        F.avg(F.when(in_fit, F.col("rating"))).alias("mean_rating"),
        F.count(F.when(in_eval, 1)).alias("n_test"),
        F.sum(F.when(in_eval, d)).alias("_s1"),
        F.sum(F.when(in_eval, d * d)).alias("_s2"),
    )
    shift = F.col("mean_rating") - F.lit(_CENTRE)
    sq = F.col("_s2") - 2 * shift * F.col("_s1") + F.col("n_test") * shift * shift
    return sums.select(
        "mean_rating",
        F.col("n_test").cast("bigint").alias("n_test"),
        F.sqrt(F.try_divide(F.greatest(sq, F.lit(0.0)), F.col("n_test"))).alias("baseline_rmse"),
    )


def improvement_pct(rmse, baseline):
    """(baseline - rmse) / baseline x 100; null for a zero baseline."""
    return F.try_divide((baseline - rmse) * F.lit(100.0), baseline)


def blended_candidates(labelled: DataFrame, weights: Sequence[float] = (0.0, 0.25, 0.5, 0.75, 1.0)) -> DataFrame:
    """Validation errors of predictors w x product mean + (1 - w) x global train mean.

    All candidates are scored in one aggregation over the validation rows,
    counted per product and rating. The global train mean is a single number
    fetched once.
    """
    g = labelled.where(F.col("split") == "train").agg(F.avg("rating")).first()[0]
    aggs = [F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_scored")]
    for c, w in enumerate(weights):
        mae, rmse = _counted_errors(F.lit(w) * F.col("prediction") + F.lit(1.0 - w) * F.lit(g) - F.col("rating"))
        aggs += [mae.alias(f"mae{c}"), rmse.alias(f"rmse{c}")]
    wide = _counted_predictions(labelled, "validation").agg(*aggs)
    stacked = ", ".join(f"{c}, {float(w)!r}D, mae{c}, rmse{c}" for c, w in enumerate(weights))
    return wide.selectExpr(
        f"stack({len(weights)}, {stacked}) as (candidate, weight, mae, rmse)", "n_scored"
    ).withColumn("candidate", F.col("candidate").cast("int"))


def best_candidate(metrics: DataFrame) -> DataFrame:
    """The candidate with the smallest finite rmse; the smaller candidate wins ties."""
    ok = F.col("rmse").isNotNull() & ~F.isnan("rmse")
    return metrics.where(ok).orderBy(F.col("rmse").asc(), F.col("candidate").asc()).limit(1)
