"""FASTA files: a ``>`` header line, then wrapped sequence lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.sequences import SEQUENCE_SEPARATOR
from quarry.operators.ordering import DEFAULT_BLOCK_ROWS, Running, running_totals

_TRAILING_SPACE = r"(?U)\s+$"
_ANY_SPACE = r"(?U)\s+"


def fasta_entries(lines: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One row per entry: ``file, entry_no, header, sequence``.

    Input: ``(file, line_no, line)``. A line starting with ``>`` opens an
    entry; its header is the rest of the line without trailing white space.
    The sequence joins the following lines up to the next header with all
    white space removed; every residue, case and symbol is kept. Lines before
    a file's first header are ignored. ``entry_no`` is 0-based per file.
    """
    piece = F.struct("line_no", "piece")
    return _entry_lines(lines, block_rows).groupBy("file", "entry_no").agg(
        F.max("header").alias("header"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.when(F.col("piece").isNotNull(), piece))), lambda p: p["piece"]),
            "",
        ).alias("sequence"),
    )


def fasta_entry_sizes(lines: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``file, entry_no, header, residues`` of the entries of :func:`fasta_entries`, without joining their sequences."""
    return _entry_lines(lines, block_rows).groupBy("file", "entry_no").agg(
        F.max("header").alias("header"), F.coalesce(F.sum(F.length("piece")), F.lit(0)).alias("residues")
    )


def _entry_lines(lines: DataFrame, block_rows: int) -> DataFrame:
    """Lines with the number of their entry, and either its ``header`` or a ``piece`` of its sequence."""
    is_header = F.col("line").startswith(">")
    marked = lines.select("file", "line_no", "line", is_header.alias("_hdr"))
    scanned = running_totals(
        marked, "line_no", [Running("_entries", F.col("_hdr").cast("bigint"), "sum")], groups=["file"],
        block_rows=block_rows,
    )
    body = scanned.where(F.col("_entries") > 0).withColumn("entry_no", F.col("_entries") - 1)
    header = F.regexp_replace(F.expr("substring(line, 2)"), _TRAILING_SPACE, "")
    piece = F.regexp_replace("line", _ANY_SPACE, "")
    return body.select(
        "file", "entry_no", "line_no",
        F.when(F.col("_hdr"), header).alias("header"), F.when(~F.col("_hdr"), piece).alias("piece"),
    )


def flatten_entries(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Render entries as ``header Ä sequence`` lines; reject those that a line cannot hold.

    These hold ``Ä`` themselves or have a line break in the header.

    Returns ``(lines, rejected)`` keyed by ``file, entry_no``.
    """
    clash = F.col("header").contains(SEQUENCE_SEPARATOR) | F.col("sequence").contains(SEQUENCE_SEPARATOR)
    clash |= F.col("header").rlike("[\r\n]")
    lines = entries.where(~clash).select(
        "file", "entry_no", F.concat("header", F.lit(SEQUENCE_SEPARATOR), "sequence").alias("line")
    )
    rejected = entries.where(clash).select("file", "entry_no", "header")
    return lines, rejected
