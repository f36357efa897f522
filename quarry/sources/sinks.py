"""Writers for word counts and report tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Output layouts of the word-count jobs.
COUNT_LAYOUTS = ("spark", "hadoop", "pig")


def count_line(layout: str, word: str = "word", count: str = "count") -> Column:
    """One output line: ``(word,3)`` (spark), ``word<TAB>3`` (hadoop), ``3<TAB>word`` (pig)."""
    w, n = F.col(word), F.col(count).cast("string")
    if layout == "spark":
        return F.concat(F.lit("("), w, F.lit(","), n, F.lit(")"))
    if layout == "hadoop":
        return F.concat(w, F.lit("\t"), n)
    if layout == "pig":
        return F.concat(n, F.lit("\t"), w)
    raise ValueError(f"unknown layout {layout!r}; expected one of {COUNT_LAYOUTS}")


def write_counts(counts: DataFrame, path: str, layout: str) -> None:
    """Write word counts as text part files; ``hadoop`` files are sorted by word.

    Nothing is quoted or escaped. The counts keep their partitioning (hash of
    the word after aggregation), so sorting happens within each part file.
    """
    out = counts.select(F.col("word"), count_line(layout).alias("value"))
    if layout == "hadoop":
        out = out.sortWithinPartitions("word")
    out.select("value").write.mode("errorifexists").option("lineSep", "\n").text(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a result table as Parquet."""
    df.write.mode("errorifexists").parquet(path)
