"""Text files as one row per line, with file name and 0-based line number.

Spark's text reader gives no line numbers. Each input split is read in
order, so a row's place inside its split follows from
``monotonically_increasing_id`` (which counts rows inside a task), and the
lines of earlier splits of the same file follow from a small table with one
row per split. Line numbers therefore do not depend on how files are split
or packed into partitions.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import strip_one_cr
from quarry.operators.ordering import offsets_by
from quarry.session import materialize

# Characters of file names that readers take for patterns.
_GLOB = re.compile(r"([\[\]{}*?\\])")


def _root_prefix(spark: SparkSession, root: str) -> str:
    """The fully qualified root, as the paths of its files begin."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    full = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return re.sub(r"^file:/+", "/", full).rstrip("/") + "/"


def read_lines(spark: SparkSession, root: str, strip_cr: bool = True, files: list[str] | None = None) -> DataFrame:
    """Read every file under ``root`` (or only ``files``) as ``(file, line_no, line)``.

    Only a line feed ends a line; with ``strip_cr`` one carriage return
    before it is dropped, so CRLF files read like LF files. Empty and blank
    lines are rows. ``file`` is the path relative to ``root``.

    The text is scanned once and written with its ids, so the numbers do not
    depend on executors that come or go. The lines are never shuffled. Inside
    a task, the rows of one input split come out consecutively, and so do
    their ``monotonically_increasing_id`` values, so a line's place in its
    split is its id minus the split's smallest id. A small table with one row
    per split (smallest id and line count) gives each split its first line
    number within the file.
    """
    prefix = _root_prefix(spark, root)
    reader = spark.read.option("lineSep", "\n")
    scan = reader.text([_GLOB.sub(r"\\\1", f) for f in files]) if files else reader.option("recursiveFileLookup", "true").text(root)
    raw = materialize(scan.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    ), name="lines")
    splits = raw.groupBy("_path", "_split").agg(F.min("_seq").alias("_first_seq"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "_path", "_split", "_first_seq", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off")
    )
    lines = raw.join(splits, ["_path", "_split"])
    # Paths come percent-encoded, but with a literal plus sign.
    path = F.url_decode(F.replace(F.col("_path"), F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(path, "^file:/+", "/")
    relative = F.when(path.startswith(prefix), path.substr(F.lit(len(prefix) + 1), F.length(path)))
    text = strip_one_cr("line") if strip_cr else F.col("line")
    return lines.select(
        F.coalesce(relative, path).alias("file"),
        (F.col("_off") + F.col("_seq") - F.col("_first_seq")).alias("line_no"),
        text.alias("line"),
    )


def with_global_line_ids(lines: DataFrame, out: str = "line_id") -> DataFrame:
    """Number lines across files: files in binary name order, then line order.

    Uses one row per file to carry offsets, never a window over all lines.
    """
    per_file = lines.groupBy("file").agg((F.max("line_no") + 1).alias("_lines"))
    offsets = offsets_by(per_file, "file", "_lines", "_file_off").select("file", "_file_off")
    return (
        lines.join(offsets, "file")
        .withColumn(out, F.col("_file_off") + F.col("line_no"))
        .drop("_file_off")
    )
