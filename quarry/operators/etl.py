"""Review ETL: dump records to flat reviews, with first-seen integer ids.

A value's id is its rank among the distinct values of its kind, ordered by
the first record that holds it. Ranks come from a running count along
``first_record_no`` (:func:`quarry.operators.ordering.running_totals`), so
numbering never gathers the dictionary in one task or on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import Running, running_totals
from quarry.sources.dump import record_values

# Keys of the two encoded fields of the review layout.
PRODUCT_KEY = "product/productId"
USER_KEY = "review/userId"

# A decimal number: optional sign, digits with an optional fraction.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def first_seen_values(records: DataFrame, kinds: Sequence[tuple[str, str]] = (("product", PRODUCT_KEY), ("user", USER_KEY))) -> DataFrame:
    """``(kind, value, first_record_no)`` for every non-null value of the given keys.

    All kinds come from one aggregation: each record contributes one
    (kind, value) pair per key, and partial minima combine map-side.
    """
    values = record_values(records, [(key, kind) for kind, key in kinds])
    pairs = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value")) for kind, _ in kinds])
    exploded = values.select("record_no", F.explode(pairs).alias("_p")).select("record_no", "_p.kind", "_p.value")
    return (
        exploded.where(F.col("value").isNotNull())
        .groupBy("kind", "value")
        .agg(F.min("record_no").alias("first_record_no"))
    )


def number_first_seen(first_seen: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Add ``id``: 0-based rank by ``first_record_no`` within each kind.

    With ``base`` (an existing dictionary ``kind, value, id``), values already
    in it keep their ids and new values continue after the largest id.
    """
    fresh = first_seen
    if base is not None:
        fresh = first_seen.join(base.select("kind", "value"), ["kind", "value"], "left_anti")
    ranked = running_totals(
        fresh, "first_record_no", [Running("_n", F.lit(1).cast("bigint"), "sum")], groups=["kind"]
    )
    ranked = ranked.withColumn("id", (F.col("_n") - 1).cast("int")).drop("_n")
    if base is None:
        return ranked.select("kind", "value", "id", "first_record_no")
    next_ids = base.groupBy("kind").agg((F.max("id") + 1).alias("_next"))
    shifted = ranked.join(next_ids, "kind", "left").select(
        "kind", "value", (F.col("id") + F.coalesce(F.col("_next"), F.lit(0))).cast("int").alias("id"), "first_record_no"
    )
    return base.select("kind", "value", "id", "first_record_no").unionByName(shifted)


def parse_decimal(c) -> F.Column:
    """The string as a double when it is a plain decimal number, else null."""
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))


def flat_reviews(records: DataFrame, layout: Sequence[tuple[str, str, str]]) -> DataFrame:
    """One row per record with one column per (review_key, column_name, column_type).

    A column takes the first field whose key matches exactly; a missing key
    gives null. ``DOUBLE`` columns are parsed as decimal numbers (null if not).
    """
    values = record_values(records, [(key, name) for key, name, _ in layout])
    cols = [
        parse_decimal(F.col(name)).alias(name) if typ.upper() == "DOUBLE" else F.col(name)
        for _, name, typ in layout
    ]
    return values.select("record_no", *cols)


def encode_ids(flat: DataFrame, dictionary: DataFrame,
               columns: Sequence[tuple[str, str]] = (("product_id", "product"), ("user_id", "user")),
               key: str = "record_no") -> DataFrame:
    """Replace string values by dictionary ids (null stays null).

    Ids are looked up on a narrow projection (``key`` and the encoded columns)
    and joined back on ``key``, so the wide rows are shuffled once rather than
    once per encoded column. Adaptive execution broadcasts a small dictionary
    and splits hot values.
    """
    target = flat.select(key, *[c for c, _ in columns])
    for column, kind in columns:
        ids = dictionary.where(F.col("kind") == kind).select(
            F.col("value").alias(f"_{column}_v"), F.col("id").alias(f"_{column}_id")
        )
        target = (
            target.join(ids, target[column] == ids[f"_{column}_v"], "left")
            .withColumn(column, F.col(f"_{column}_id").cast("int"))
            .drop(f"_{column}_v", f"_{column}_id")
        )
    encoded = [c for c, _ in columns]
    return flat.drop(*encoded).join(target, key).select(*flat.columns)
