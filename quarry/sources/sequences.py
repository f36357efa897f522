"""Flattened sequence records: header, ``Ä`` (U+00C4), sequence, optional extra cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.sequences import SEQUENCE_SEPARATOR


def sequence_records(lines: DataFrame, line: str = "line", key: str = "line_id") -> tuple[DataFrame, DataFrame]:
    """Split flattened lines into ``(key, header, sequence)``; quarantine lines without ``Ä``.

    The header is the text before the first ``Ä``, the sequence the text up
    to the next one (or the end); later cells are ignored and nothing is
    trimmed. Returns ``(records, quarantined)``.
    """
    has_sep = F.instr(F.col(line), SEQUENCE_SEPARATOR) > 0
    cells = F.split(F.col(line), SEQUENCE_SEPARATOR, -1)
    records = lines.where(has_sep).select(
        key, F.get(cells, 0).alias("header"), F.get(cells, 1).alias("sequence")
    )
    quarantined = lines.where(~has_sep).select(key, F.lit("no_delimiter").alias("reason"))
    return records, quarantined


def read_sequence_files(spark: SparkSession, root: str) -> DataFrame:
    """Read flattened sequence text files as ``(line_id, line)`` in file and line order."""
    from quarry.sources.text import read_lines, with_global_line_ids

    return with_global_line_ids(read_lines(spark, root)).select("line_id", "line")
