"""Rating baseline of one bias per user and per product, fitted by least squares.

The biases minimise the squared errors of ``mean + user bias + product bias``
plus ``penalty`` times their own squares. The user biases follow from the
product biases, which leaves one linear system with an unknown per product.
It is solved by conjugate gradients: each step sends the products' direction
to the users who rated them and back, and only sums reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import discard, materialize

#: Part of the first squared residual at which the system counts as solved.
TOLERANCE = 1e-22


def _through_users(pairs: DataFrame, users: DataFrame, products: DataFrame, value: str) -> DataFrame:
    """``(product_id, back)``: each product's sum over its ratings of what its users get from all products' ``value``."""
    # Merged, as a broadcast would send these tables through the Spark driver in every step.
    sums = pairs.join(products.select("product_id", value).hint("merge"), "product_id").groupBy("user_id").agg(
        F.sum(F.col(value) * F.col("n")).alias("_sum")
    )
    # Written, so that adaptive execution can split the rows of a very active user in the next join.
    shares = materialize(users.join(sums.hint("merge"), "user_id").select("user_id", (F.col("_sum") / F.col("weight")).alias("_share")))
    back = pairs.join(shares.hint("merge"), "user_id").groupBy("product_id").agg(F.sum(F.col("_share") * F.col("n")).alias("back"))
    written = materialize(back)
    discard(shares)
    return written


def fit_biases(train: DataFrame, penalty: float = 10.0, max_steps: int = 200) -> tuple[float | None, DataFrame, DataFrame]:
    """Mean rating, ``(user_id, bias)`` and ``(product_id, bias)`` of the ``train`` ratings.

    Repeated ratings all count. Without ratings the mean is None and both
    tables are empty. ``penalty`` must be positive.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive, or the biases are not unique")
    mean = train.agg(F.avg("rating")).first()[0]
    pairs = materialize(train.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating") - F.lit(mean)).alias("excess")
    ), name="rated-pairs")
    users, products = (
        materialize(pairs.groupBy(key).agg(
            (F.sum("n") + F.lit(float(penalty))).alias("weight"), F.sum("excess").alias("excess")
        ), name=key)
        for key in ("user_id", "product_id")
    )
    # What the users' own biases explain is taken off the products' excess.
    shares = users.select("user_id", (F.col("excess") / F.col("weight")).alias("_share"))
    explained = pairs.join(shares, "user_id").groupBy("product_id").agg(F.sum(F.col("_share") * F.col("n")).alias("_known"))
    rest = F.col("excess") - F.col("_known")
    state = materialize(products.join(explained, "product_id").select(
        "product_id", "weight", F.lit(0.0).alias("bias"), rest.alias("rest"), (rest / F.col("weight")).alias("direction")
    ))
    size = F.sum(F.col("rest") * F.col("rest") / F.col("weight"))
    first = left = state.agg(size).first()[0] or 0.0
    for _ in range(max_steps):
        if left <= first * TOLERANCE:
            break
        back = _through_users(pairs, users, state, "direction")
        image = F.col("weight") * F.col("direction") - F.col("back")
        moved = state.join(back.hint("merge"), "product_id").withColumn("image", image)
        step = left / moved.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
        moved = moved.withColumn("bias", F.col("bias") + F.lit(step) * F.col("direction"))
        moved = moved.withColumn("rest", F.col("rest") - F.lit(step) * F.col("image"))
        before, left = left, moved.agg(size).first()[0]
        direction = F.col("rest") / F.col("weight") + F.lit(left / before) * F.col("direction")
        following = materialize(moved.select("product_id", "weight", "bias", "rest", direction.alias("direction")))
        discard(state, back)
        state = following
    else:
        raise RuntimeError(f"the biases did not settle within {max_steps} steps")
    product_biases = state.select("product_id", "bias")
    taken = pairs.join(product_biases, "product_id").groupBy("user_id").agg(F.sum(F.col("bias") * F.col("n")).alias("_taken"))
    bias = (F.col("excess") - F.col("_taken")) / F.col("weight")
    return mean, users.join(taken, "user_id").select("user_id", bias.alias("bias")), product_biases


def predict_from_biases(rows: DataFrame, mean: float | None, users: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``prediction`` to every row; a user or product without a bias counts as average."""
    for key, biases in (("user_id", users), ("product_id", products)):
        rows = rows.join(biases.withColumnRenamed("bias", f"_{key}_bias"), key, "left")
    bias = [F.coalesce(f"_{key}_bias", F.lit(0.0)) for key in ("user_id", "product_id")]
    total = F.lit(mean).cast("double") + bias[0] + bias[1]
    return rows.withColumn("prediction", total).drop("_user_id_bias", "_product_id_bias")
