"""Review ETL job: raw dump lines to flat reviews and id dictionaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import etl
from quarry.session import materialize
from quarry.sources import dump
from quarry.sources.reviews import render_review_lines, write_review_lines

# Columns holding the encoded values and the dictionary kind of each.
ENCODED = (("product_id", "product"), ("user_id", "user"))


def parse_dump(lines: DataFrame, layout: Sequence[tuple[str, str, str]], records_path: str,
               quarantine_path: str, record_offset: int = 0):
    """Records and flat rows (trimmed strings) of dump lines.

    ``record_offset`` shifts ``record_no`` so that later batches continue
    the numbering of earlier ones. The labelled lines are persisted (both
    the records and the lines without a colon read them) until both are written:
    the records to ``records_path``, since the dictionary, the flat rows and
    the counts all read them, and the bad lines to ``quarantine_path``.
    """
    labelled = dump.dump_lines_with_records(lines)
    if record_offset:
        labelled = labelled.withColumn("record_no", F.col("record_no") + F.lit(record_offset))
    labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    records = materialize(dump.review_records(labelled), records_path)
    dump.dump_bad_lines(labelled).write.mode("overwrite").parquet(quarantine_path)
    labelled.unpersist()
    return records, etl.flat_reviews(records, layout)


def review_etl_job(lines: DataFrame, layout: Sequence[tuple[str, str, str]], out: str, encode: bool = True) -> DataFrame:
    """Run the ETL and write its outputs under ``out``.

    Writes ``quarantine`` (lines without a colon), ``records``, ``reviews``
    (flat rows as Parquet), ``flat`` (U+000E-delimited text, one line per
    review in record order), ``rejected`` (rows a text line cannot hold)
    and, when ``encode``, the ``products`` and ``users`` dictionaries
    (value, id) plus their combined ``dictionary``. Returns the flat rows
    read back.
    """
    records, flat = parse_dump(lines, layout, f"{out}/records", f"{out}/quarantine")
    if encode:
        dictionary = materialize(etl.number_first_seen(etl.first_seen_values(records)), f"{out}/dictionary")
        for _, kind in ENCODED:
            dictionary.where(F.col("kind") == kind).select("value", "id").write.parquet(f"{out}/{kind}s")
        flat = etl.encode_ids(flat, dictionary, ENCODED)
    names = [name for _, name, _ in layout]
    flat = flat.select("record_no", *names)
    flat.write.parquet(f"{out}/reviews")
    result = flat.sparkSession.read.parquet(f"{out}/reviews")
    as_text = result.select("record_no", *[F.col(n).cast("string").alias(n) for n in names])
    lines_out, rejected = render_review_lines(as_text, names, key="record_no")
    write_review_lines(lines_out, f"{out}/flat", key="record_no")
    rejected.write.parquet(f"{out}/rejected")
    return result
