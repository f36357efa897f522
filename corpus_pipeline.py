"""Prepare a documents table for training, one stage after the other.

``run(spark, folder)`` takes ``<folder>/documents.parquet`` through STAGES:
toxic documents go, one of each group of near copies stays, documents that
hold benchmark items go, credentials are masked, and the rest is sampled
towards balanced sources and languages. Each stage's result is written under
the checkpoint folder and read again by the next one. Every row gets a key of
its own, written with the first stage's result, and all stages keep, change,
drop or sample rows by that key. So ``doc_id`` may be repeated or null. Texts
stay where they are: a stage decides row by row, or looks up a short list of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import benchmark_leaks, near_copies, secret_scan, source_mixing, toxicity
from quarry.session import materialize
from quarry.sources.tables import read_table


#: Column with the rows' keys; the last stage takes it away.
KEY = "_pipeline_row_key"


def keyed(docs: DataFrame) -> DataFrame:
    """Documents with a unique key for each row; written once, as keys given anew could differ."""
    if KEY in docs.columns:
        return docs
    return materialize(docs.withColumn(KEY, F.monotonically_increasing_id()), name="keyed")


def refuse_reserved(docs: DataFrame) -> None:
    """Raise an error if the table has columns that the pipeline adds, as they would be mistaken or lost."""
    if taken := {KEY, "sampling_weight"}.intersection(docs.columns):
        raise ValueError(f"rename these columns of the documents first: {', '.join(sorted(taken))}")


def _by_key(docs: DataFrame) -> DataFrame:
    """Documents with their key as ``doc_id``, by which the operators tell them apart."""
    return docs.withColumn("doc_id", F.col(KEY))


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Documents whose key is not among the ``doc_id`` of ``found``.

    The keys are written first, so that Spark knows their size and sends a short list to the texts.
    """
    keys = materialize(found.select(F.col("doc_id").alias(KEY)).distinct(), name="dropped")
    return docs.join(keys, KEY, "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, trained on the labelled ones, predicts as toxic.

    Null and empty texts stay. An empty table gives an empty table.
    """
    refuse_reserved(docs)
    model = toxicity.train_on_labels(docs, read_table(spark, sf_dir, "labels"))
    # The other columns travel inside a struct, where their names cannot clash.
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")
    rows = docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", others)
    kept = toxicity.score_toxicity(rows, model, carried=("text", "others")).where("predicted = 0")
    columns = (F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns)
    return kept.select(*columns, F.col("doc_id").alias(KEY))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest id, and of equal ids the first row.

    Null and empty texts are no copies. An empty table gives an empty table.
    """
    docs = keyed(docs)
    linked = near_copies.near_copies(_by_key(docs)).where("doc_id <> component_id").select("doc_id", "component_id")
    linked = materialize(linked, name="copies")
    members = linked.union(linked.select("component_id", "component_id").distinct())
    ids = docs.select(F.col(KEY).alias("key"), F.col("doc_id").alias("id"))
    order = F.struct(F.col("id").isNull().alias("none"), "id", "key")
    named = members.join(ids, members["doc_id"] == ids["key"])
    kept = named.groupBy("component_id").agg(F.min(order).alias("first")).select(F.col("first.key").alias("doc_id"))
    return _without(docs, members.join(kept, "doc_id", "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with other numbers, names or units.

    Null and empty texts stay. An empty table gives an empty table.
    """
    docs = keyed(docs)
    return _without(docs, benchmark_leaks.find_leaks(_by_key(docs), read_table(spark, sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts and count ``n_chars`` of changed texts anew.

    Null and empty texts stay as they are. An empty table gives an empty table.
    """
    docs = keyed(docs)
    # The other columns travel inside a struct, where their names cannot clash.
    others = F.struct(F.length("text").alias("length"), F.struct(*(c for c in docs.columns if c != "text")).alias("columns"))
    rows = docs.select(F.col(KEY).alias("doc_id"), "text", others.alias("others"))
    masked = secret_scan.redact(rows, secret_scan.scan_secrets(rows))
    size = F.when(F.length("text") != F.col("others.length"), F.length("text").cast("long"))
    new = {"text": F.col("text"), "n_chars": F.coalesce(size, "others.columns.n_chars")}
    return masked.select(*(new.get(c, F.col("others.columns")[c]).alias(c) for c in docs.columns))


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents towards the wanted shares; ``sampling_weight`` is one over the chance to be taken.

    Null and empty texts count as texts without tokens. An empty table gives an empty table.
    """
    docs = keyed(docs)
    rows = docs.select(F.col(KEY).alias("doc_id"), "text", "source", "lang", F.struct(*docs.columns).alias("row"))
    taken = source_mixing.mix_sources(rows, carried=["row"]).where("selected")
    return taken.select("row.*", (1 / F.col("probability")).alias("sampling_weight")).drop(KEY)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("source mixing", sample_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents table of a folder through all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name=name.replace(" ", "-"))
    return docs
