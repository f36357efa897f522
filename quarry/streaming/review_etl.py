"""Incremental review ETL: dump files are processed as they arrive.

The streaming file source decides which files are new and records them in
its checkpoint, so a restart neither skips nor repeats a file. Each
micro-batch reads its (few) new files with line numbers, parses them like
the batch ETL and writes five outputs under ``state``, each in a
``batch=<id>`` folder written with overwrite:

* ``records``: the parsed records;

* ``reviews``: flat rows with integer ids;
* ``dictionary``: the product and user values first seen in this batch;
* ``quarantine``: dump lines without a colon;
* ``progress``: the next free ``record_no``.

A batch reads the committed state of earlier batches only, so replaying a
batch after a crash gives the same rows, and the final tables equal the
batch ETL over all files processed in name order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import etl
from quarry.plans.review_etl import ENCODED, parse_dump
from quarry.session import path_exists
from quarry.sources.text import read_lines
from quarry.streaming.aggregates import MAX_FILE_AGE


def _committed(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id``; None before the first batch."""
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("batch") < batch_id).drop("batch")


def _process(spark: SparkSession, root: str, state: str, layout: Sequence[tuple[str, str, str]],
             after_batch: Callable[[int], None] | None = None):
    names = [name for _, name, _ in layout]
    # Next free record number after the last batch this run finished; after
    # a restart it is read back from the committed progress table.
    progress: dict[int, int] = {}

    def next_record_no(batch_id: int) -> int:
        if batch_id - 1 in progress:
            return progress[batch_id - 1]
        done = _committed(spark, f"{state}/progress", batch_id)
        if done is None:
            return 0
        row = done.agg(F.max("next_record_no")).first()
        return int(row[0]) if row and row[0] is not None else 0

    def handle(batch: DataFrame, batch_id: int) -> None:
        paths = sorted(r["path"] for r in batch.collect())
        if not paths:
            return
        offset = next_record_no(batch_id)
        lines = read_lines(spark, root, strip_cr=False, files=paths)  # the parser drops one CR
        records, flat = parse_dump(
            lines, layout, f"{state}/records/batch={batch_id}", f"{state}/quarantine/batch={batch_id}", offset
        )
        base = _committed(spark, f"{state}/dictionary", batch_id)
        full = etl.number_first_seen(etl.first_seen_values(records), base)
        new = full if base is None else full.join(base.select("kind", "value"), ["kind", "value"], "left_anti")
        new.write.mode("overwrite").parquet(f"{state}/dictionary/batch={batch_id}")
        dictionary = _committed(spark, f"{state}/dictionary", batch_id + 1)
        encoded = etl.encode_ids(flat, dictionary, ENCODED).select("record_no", *names)
        encoded.write.mode("overwrite").parquet(f"{state}/reviews/batch={batch_id}")
        count = records.count()
        spark.createDataFrame([(offset + count,)], "next_record_no bigint").write.mode("overwrite").parquet(
            f"{state}/progress/batch={batch_id}"
        )
        progress[batch_id] = offset + count
        if after_batch:
            after_batch(batch_id)

    return handle


def run_incremental_etl(spark: SparkSession, root: str, state: str, layout: Sequence[tuple[str, str, str]],
                        files_per_batch: int | None = None,
                        after_batch: Callable[[int], None] | None = None) -> DataFrame:
    """Process dump files under ``root`` that earlier runs have not seen; return all flat rows so far.

    All waiting files form one batch, which numbers their records in name order.
    ``files_per_batch`` limits a batch; batches then follow the files' modification times.
    ``after_batch`` is called with a batch's id once its outputs are written, and again if the batch is replayed.
    """
    # One row per new file (binaryFile without its content column reads no
    # data); the batch handler then reads exactly those files with line numbers.
    source = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("maxFilesPerTrigger", str(files_per_batch or 2**31 - 1))
        .option("maxFileAge", MAX_FILE_AGE)
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path")
    )
    query = (
        source.writeStream.foreachBatch(_process(spark, root, state, layout, after_batch))
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .queryName("review_incremental_etl")
        .start()
    )
    query.awaitTermination()
    return flat_reviews_so_far(spark, state, layout)


def flat_reviews_so_far(spark: SparkSession, state: str,
                        layout: Sequence[tuple[str, str, str]] | None = None) -> DataFrame:
    """All flat rows written by committed batches; empty (with the layout's columns) before the first."""
    if not path_exists(spark, f"{state}/reviews"):
        encoded = {column for column, _ in ENCODED}
        cols = ["record_no bigint"] + [
            f"{name} {'int' if name in encoded else 'double' if typ.upper() == 'DOUBLE' else 'string'}"
            for _, name, typ in (layout or [])
        ]
        return spark.createDataFrame([], ", ".join(cols))
    return spark.read.parquet(f"{state}/reviews").drop("batch")
