"""Running totals and dense row numbers along an ordered key, at scale.

A window over a whole table (``row_number() OVER (ORDER BY ...)``) moves
every row into one task. Here the order key is cut into blocks of
``block_rows`` consecutive values instead:

1. Inside each (group, block) a window computes the local running value.
   Because order values are unique within a group, a block holds at most
   ``block_rows`` rows, so no task grows with the data.
2. Each block is summarised into one row. The summary table has about
   n / block_rows rows; a window over it gives every block the total of all
   earlier blocks in its group.
3. The block totals are joined back on (group, block) and combined with the
   local values. The large side keeps the partitioning of step 1, so only
   the small carry table moves; adaptive execution broadcasts it instead
   when its measured size is under the threshold.

The plan is deterministic, so recomputing a lost partition gives the same
numbers, and it needs no checkpoint. Order keys must be unique within a group
and roughly dense (line numbers, line ids, record numbers); very sparse keys
only make the summary table larger.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1 << 16

_BLOCK = "_blk"


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``out = kind(value)`` over the rows up to the current one.

    ``kind`` is ``sum``, ``max`` or ``min``; nulls are ignored. With
    ``inclusive=False`` the current row is left out (the value over all
    earlier rows only).
    """

    out: str
    value: Column
    kind: str = "sum"
    inclusive: bool = True


def _agg(kind: str, c: Column) -> Column:
    return {"sum": F.sum, "max": F.max, "min": F.min}[kind](c)


def _combine(kind: str, carried: Column, local: Column) -> Column:
    if kind == "sum":
        return F.coalesce(carried, F.lit(0)) + F.coalesce(local, F.lit(0))
    pick = F.greatest if kind == "max" else F.least
    return pick(carried, local)  # greatest/least skip nulls


def running_totals(
    df: DataFrame,
    order: str,
    measures: Sequence[Running],
    groups: Sequence[str] = (),
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add running aggregates along integral column ``order`` within ``groups``."""
    groups = list(groups)
    keyed = df.withColumn(_BLOCK, F.floor(F.col(order) / F.lit(block_rows)).cast("bigint"))
    for i, m in enumerate(measures):
        keyed = keyed.withColumn(f"_v{i}", m.value)

    upto = Window.partitionBy(*groups, _BLOCK).orderBy(order)
    local = keyed
    for i, m in enumerate(measures):
        frame = upto.rowsBetween(Window.unboundedPreceding, 0 if m.inclusive else -1)
        local = local.withColumn(f"_l{i}", _agg(m.kind, F.col(f"_v{i}")).over(frame))

    # The window's output is already hash-partitioned by (groups, block), so
    # this aggregation and the join below add no shuffle of the large side.
    summary = local.groupBy(*groups, _BLOCK).agg(
        *[_agg(m.kind, F.col(f"_v{i}")).alias(f"_b{i}") for i, m in enumerate(measures)]
    )
    earlier = Window.partitionBy(*groups).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *groups,
        _BLOCK,
        *[_agg(m.kind, F.col(f"_b{i}")).over(earlier).alias(f"_c{i}") for i, m in enumerate(measures)],
    )

    out = local.join(carry, [*groups, _BLOCK], "inner")
    for i, m in enumerate(measures):
        out = out.withColumn(m.out, _combine(m.kind, F.col(f"_c{i}"), F.col(f"_l{i}")))
    drop = [_BLOCK] + [f"_{p}{i}" for i in range(len(measures)) for p in ("v", "l", "c")]
    return out.drop(*drop)


def with_row_ids(
    df: DataFrame, order: str, out: str = "row_id", block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Add ``out``: the 0-based rank of each row by the unique integral column ``order``.

    The ids are dense (0 to n-1) and do not depend on partitioning.
    """
    ranked = running_totals(df, order, [Running("_rank", F.lit(1).cast("bigint"))], block_rows=block_rows)
    return ranked.withColumn(out, F.col("_rank") - 1).drop("_rank")


def offsets_by(df: DataFrame, key: str, count_col: str, out: str) -> DataFrame:
    """Exclusive prefix sum of ``count_col`` over a small table ordered by ``key``.

    Meant for tables with one row per file or per partition, whose size is
    bounded by the number of files, not by the number of rows.
    """
    earlier = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(out, F.coalesce(F.sum(count_col).over(earlier), F.lit(0)).cast("bigint"))
