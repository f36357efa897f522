"""Raw review dumps: blocks of ``key: value`` lines separated by blank lines.

Segmentation works on blocks of consecutive line numbers (as
:mod:`quarry.operators.ordering` does), so a file of any size is spread over
many tasks and no record boundary depends on how the file was split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import trim_space
from quarry.functions.text import strip_one_cr
from quarry.operators.ordering import DEFAULT_BLOCK_ROWS, offsets_by

_BLANK = r"(?U)^\s*$"
_BLOCK = "_blk"


def dump_lines_with_records(lines: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Label every non-separator line of a dump with its ``record_no``.

    Input: ``(file, line_no, line)`` with dense 0-based line numbers per file.
    One trailing CR is dropped; a separator is an empty or white-space line.
    Records are maximal runs of other lines within a file, numbered from 0
    over files in binary name order. Output: ``file, line_no, text,
    record_no, has_colon, key, value`` for the non-separator lines.

    One shuffle of the lines: inside each block of ``block_rows`` line
    numbers a window finds record starts (a line after a separator) and
    counts them; whether a block's first line starts a record, and how many
    records begin in earlier blocks and files, come from small tables with
    one row per block and per file.
    """
    text = strip_one_cr("line")
    marked = (
        lines.select("file", "line_no", text.alias("text"))
        .withColumn("_sep", F.col("text").rlike(_BLANK))
        .withColumn(_BLOCK, F.floor(F.col("line_no") / F.lit(block_rows)).cast("bigint"))
    )
    in_block = Window.partitionBy("file", _BLOCK).orderBy("line_no")
    local = marked.withColumn("_after_sep", F.lag("_sep").over(in_block)).withColumn(
        "_start", (~F.col("_sep") & F.coalesce(F.col("_after_sep"), F.lit(False))).cast("bigint")
    ).withColumn("_local", F.sum("_start").over(in_block.rowsBetween(Window.unboundedPreceding, 0)))

    blocks = local.groupBy("file", _BLOCK).agg(
        F.sum("_start").alias("_inner"),
        (~F.min_by("_sep", "line_no")).alias("_opens_content"),
        F.max_by("_sep", "line_no").alias("_ends_sep"),
    )
    by_block = Window.partitionBy("file").orderBy(_BLOCK)
    prev_ends_sep = F.lag("_ends_sep").over(by_block)
    blocks = blocks.withColumn(
        "_first_start", (F.col("_opens_content") & F.coalesce(prev_ends_sep, F.lit(True))).cast("bigint")
    ).withColumn("_starts", F.col("_first_start") + F.col("_inner"))
    blocks = blocks.withColumn(
        "_before",
        F.coalesce(F.sum("_starts").over(by_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    per_file = blocks.groupBy("file").agg(F.sum("_starts").alias("_records"))
    file_offsets = offsets_by(per_file, "file", "_records", "_rec_off").select("file", "_rec_off")
    carry = blocks.join(file_offsets, "file").select(
        "file", _BLOCK, (F.col("_rec_off") + F.col("_before") + F.col("_first_start")).alias("_base")
    )
    content = local.where(~F.col("_sep")).join(carry, ["file", _BLOCK])
    colon = F.instr(F.col("text"), ":")
    return content.select(
        "file",
        "line_no",
        "text",
        (F.col("_base") + F.col("_local") - 1).cast("bigint").alias("record_no"),
        (colon > 0).alias("has_colon"),
        F.when(colon > 0, F.substring_index(F.col("text"), ":", 1)).alias("key"),
        F.when(colon > 0, trim_space(F.expr("substring(text, instr(text, ':') + 1)"))).alias("value"),
    )


def review_records(labelled: DataFrame) -> DataFrame:
    """One row per record: ``record_no, file, first_line_no, fields``.

    ``fields`` holds the (key, value) pairs in line order, repeated keys kept;
    lines without a colon belong to the record but give no field.
    """
    field = F.when(F.col("has_colon"), F.struct("line_no", "key", "value"))
    return labelled.groupBy("record_no", "file").agg(
        F.min("line_no").alias("first_line_no"),
        F.transform(
            F.array_sort(F.collect_list(field)),
            lambda f: F.struct(f["key"].alias("key"), f["value"].alias("value")),
        ).alias("fields"),
    ).select("record_no", "file", "first_line_no", "fields")


def dump_bad_lines(labelled: DataFrame) -> DataFrame:
    """Non-separator lines with no colon: ``file, line_no, line, record_no``."""
    return labelled.where(~F.col("has_colon")).select(
        "file", "line_no", F.col("text").alias("line"), "record_no"
    )


def record_values(records: DataFrame, key_columns: list[tuple[str, str]]) -> DataFrame:
    """Turn ``fields`` into columns: each (review_key, column_name) takes the first matching value."""
    cols = [_first_value(k).alias(name) for k, name in key_columns]
    return records.select("record_no", *cols)


def _first_value(key: str):
    return F.get(F.filter("fields", lambda f: f["key"] == F.lit(key)), 0)["value"]
