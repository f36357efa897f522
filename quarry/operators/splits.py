"""Train / validation / test splits by the last digit of a dense row id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import with_row_ids


def number_ratings(ratings: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Add ``row_id``: the 0-based rank of ``line_id`` among all ratings."""
    if block_rows:
        return with_row_ids(ratings, "line_id", "row_id", block_rows=block_rows)
    return with_row_ids(ratings, "line_id", "row_id")


def _bucket() -> F.Column:
    return F.pmod(F.col("row_id"), F.lit(10))


def three_way(numbered: DataFrame) -> DataFrame:
    """Label ``split``: train for last digit 0-3, validation 4-5, test 7-9; digit 6 is dropped."""
    b = _bucket()
    split = F.when(b < 4, "train").when(b < 6, "validation").when(b >= 7, "test")
    return numbered.withColumn("split", split).where(F.col("split").isNotNull())


def three_way_legacy(numbered: DataFrame) -> DataFrame:
    """Overlapping split as an operator-precedence slip computes it: one row per membership.

    ``validation`` holds digits 4 and up *or* row ids whose bit 2 is clear.
    """
    b = _bucket()
    memberships = F.array(
        F.when(b < 4, F.lit("train")),
        F.when((b >= 4) | ((F.col("row_id").bitwiseAND(F.lit(4))) == 0), F.lit("validation")),
        F.when(b >= 7, F.lit("test")),
    )
    return numbered.withColumn("split", F.explode(F.array_compact(memberships)))


def holdout(numbered: DataFrame, validation_from: int = 6) -> DataFrame:
    """Two-way split: train for digits 0-5, validation for ``validation_from``-9."""
    b = _bucket()
    split = F.when(b <= 5, "train").when(b >= validation_from, "validation")
    return numbered.withColumn("split", split).where(F.col("split").isNotNull())


def split_sizes(labelled: DataFrame) -> DataFrame:
    """Rows per split."""
    return labelled.groupBy("split").agg(F.count(F.lit(1)).alias("row_count"))


def union_splits(labelled: DataFrame, splits=("train", "validation")) -> DataFrame:
    """Bag union of the named splits, each row tagged with its origin."""
    parts = [labelled.where(F.col("split") == s) for s in splits]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
