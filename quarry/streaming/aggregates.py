"""Running counts kept current as new files arrive: words, residues, product means.

Each job is a Structured Streaming aggregation. Its per-key state lives in
the query's checkpoint; after each micro-batch the keys whose totals changed
are upserted into the output table. The output table is a log of
``batch=<id>`` folders, each written with overwrite, so a batch replayed
after a crash replaces its own rows instead of adding them again. Reading
the table takes each key's row from its latest batch.

Rows that fail to parse are written by a second streaming query to a
quarantine folder with Spark's exactly-once file sink.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions import checks
from quarry.functions.checks import REVIEW_CELLS
from quarry.functions.sequences import SEQUENCE_SEPARATOR, residues
from quarry.functions.text import tokens
from quarry.operators import reviews
from quarry.session import path_exists

LINE_SCHEMA = "value string"

# A century: no waiting file is too old to be read.
MAX_FILE_AGE = "36500d"


def read_stream(spark: SparkSession, source: str, fmt: str, schema: StructType | str | None = None,
                max_files: int | None = None) -> DataFrame:
    """A file stream: ``text`` gives one ``value`` row per line; other formats need ``schema``.

    Files count however old they are; without :data:`MAX_FILE_AGE` Spark skips
    those more than a week older than the newest one.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if fmt == "text":
        return reader.option("lineSep", "\n").text(source)
    return reader.schema(schema).format(fmt).load(source)


def _upsert_batches(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return write


def run_upsert(aggregated: DataFrame, out: str, checkpoint: str, name: str, available_now: bool = True):
    """Start the aggregation in update mode, upserting changed keys after each batch."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_batches(out))
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_quarantine(bad: DataFrame, out: str, checkpoint: str, name: str, available_now: bool = True):
    """Append rejected rows to a Parquet folder with the exactly-once file sink."""
    writer = (
        bad.writeStream.outputMode("append").format("parquet")
        .option("path", out).option("checkpointLocation", checkpoint).queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current(spark: SparkSession, out: str, keys: Sequence[str], values: Sequence[str],
            schema: str | None = None) -> DataFrame:
    """The upserted table as it stands: for each key, the values of its latest batch.

    Before any batch has written rows the table is empty (with ``schema``).
    """
    if not path_exists(spark, out):
        return spark.createDataFrame([], schema or ", ".join(f"{c} string" for c in [*keys, *values]))
    log = spark.read.parquet(out)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


# --- word counts --------------------------------------------------------------------


def word_count_stream(lines: DataFrame, text: str = "value") -> DataFrame:
    """Streaming counts of white-space tokens."""
    words = lines.select(F.explode(tokens(F.col(text), "whitespace")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def stream_word_counts(spark: SparkSession, source: str, state: str, fmt: str = "text",
                       schema=None, text: str = "value",
                       max_files: int | None = None) -> DataFrame:
    """Process every new file under ``source`` and return the current ``(word, count)`` table."""
    lines = read_stream(spark, source, fmt, schema, max_files)
    q = run_upsert(word_count_stream(lines, text), f"{state}/counts", f"{state}/checkpoint", "word_counts")
    q.awaitTermination()
    return current(spark, f"{state}/counts", ["word"], ["count"], "word string, count bigint")


# --- residue counts -----------------------------------------------------------------


def stream_residue_counts(spark: SparkSession, source: str, state: str, fmt: str = "text",
                          schema=None, text: str = "value",
                          max_files: int | None = None) -> DataFrame:
    """Residue counts over flattened sequence lines; lines without ``Ä`` are quarantined."""
    lines = read_stream(spark, source, fmt, schema, max_files)
    has_sep = F.instr(F.col(text), SEQUENCE_SEPARATOR) > 0
    seq = F.get(F.split(F.col(text), SEQUENCE_SEPARATOR, -1), 1)
    counts = (
        lines.where(has_sep)
        .select(F.explode(residues(seq)).alias("residue"))
        .groupBy("residue")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    q1 = run_upsert(counts, f"{state}/counts", f"{state}/checkpoint", "residue_counts")
    q2 = run_quarantine(lines.where(~has_sep), f"{state}/quarantine", f"{state}/quarantine-checkpoint",
                        "residue_quarantine")
    q1.awaitTermination()
    q2.awaitTermination()
    return current(spark, f"{state}/counts", ["residue"], ["count"], "residue string, count bigint")


# --- product means ------------------------------------------------------------------


def stream_product_means(spark: SparkSession, source: str, state: str, fmt: str = "parquet",
                         schema=None, max_files: int | None = None) -> DataFrame:
    """Per-product rating counts and means over flat review rows as they arrive.

    ``fmt="text"`` reads U+000E-delimited lines (no line ids); other formats
    read rows with ``line_id`` and the ten cells. Rows failing the product,
    user or score check go to ``state/quarantine``.
    """
    raw = read_stream(spark, source, fmt, schema, max_files)
    if fmt == "text":
        cells = F.split(F.col("value"), "\u000e", -1)
        raw = raw.select(F.lit(None).cast("bigint").alias("line_id"),
                         *[F.get(cells, i).alias(c) for i, c in enumerate(REVIEW_CELLS)])
    ok = checks.id_ok(F.col("product")) & checks.id_ok(F.col("user")) & checks.score_ok(F.col("score"))
    ratings = reviews.rating_triples(raw)
    state_agg = ratings.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.sum("rating").alias("rating_sum")
    )
    q1 = run_upsert(state_agg, f"{state}/means", f"{state}/checkpoint", "product_means")
    q2 = run_quarantine(reviews.rating_failures(raw.where(~ok)), f"{state}/quarantine",
                        f"{state}/quarantine-checkpoint", "product_means_quarantine")
    q1.awaitTermination()
    q2.awaitTermination()
    table = current(spark, f"{state}/means", ["product_id"], ["review_count", "rating_sum"],
                    "product_id int, review_count bigint, rating_sum double")
    return table.select(
        "product_id", "review_count", (F.col("rating_sum") / F.col("review_count")).alias("mean_rating")
    )
