"""Flat review files: one review per line, cells joined by U+000E.

Reading uses the text source and splits each line by position, with no
quoting or escaping: a cell starting with ``"`` is kept as written, which
the CSV reader would not do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.checks import REVIEW_CELLS, any_breaks_layout
from quarry.sources.text import read_lines, with_global_line_ids

# Field separator of flat review lines: U+000E (octal 016, "shift out").
REVIEW_SEPARATOR = "\u000e"


def split_review_line(line: Column, names: Sequence[str] = REVIEW_CELLS) -> list[Column]:
    """Cells of a flat review line by position; missing trailing cells are null."""
    cells = F.split(line, REVIEW_SEPARATOR, -1)
    return [F.get(cells, i).alias(name) for i, name in enumerate(names)]


def read_review_lines(
    spark: SparkSession, path: str, names: Sequence[str] = REVIEW_CELLS
) -> DataFrame:
    """Read U+000E-delimited review lines into one string column per position.

    Cells after ``len(names)`` are ignored; empty cells read as empty strings.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(*split_review_line(F.col("value"), names))


def read_review_files(spark: SparkSession, root: str) -> DataFrame:
    """Read flat review files with a ``line_id``: files in name order, then line order."""
    lines = with_global_line_ids(read_lines(spark, root))
    return lines.select("line_id", *split_review_line(F.col("line")))


def render_review_lines(
    df: DataFrame, cells: Sequence[str] = REVIEW_CELLS, key: str = "line_id"
) -> tuple[DataFrame, DataFrame]:
    """Render rows as flat review lines and split off rows that would break the layout.

    Returns ``(lines, rejected)``: ``lines`` has ``key`` and ``line`` (null
    cells written as empty strings so positions never shift); ``rejected``
    has ``key`` and ``reason`` for rows holding U+000E, CR or LF in a cell.
    """
    bad = any_breaks_layout(cells)
    line = F.concat_ws(REVIEW_SEPARATOR, *[F.coalesce(F.col(c), F.lit("")) for c in cells])
    lines = df.where(~bad).select(key, line.alias("line"))
    rejected = df.where(bad).select(key, F.lit("delimiter").alias("reason"))
    return lines, rejected


def write_review_lines(lines: DataFrame, path: str, key: str = "line_id") -> None:
    """Write rendered lines as text part files, in ``key`` order across files."""
    lines.orderBy(key).select(F.col("line").alias("value")).write.mode("errorifexists").option(
        "lineSep", "\n"
    ).text(path)
