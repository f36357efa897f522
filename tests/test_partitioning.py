"""Ordered numbering does not depend on the number of shuffle partitions."""

import pytest

from quarry.plans import table_queries as q

NAMES = ["unique_row_ids", "review_blocks_ingest", "first_seen_ids", "fasta_ingest", "late_reviews", "split_three_way"]


@pytest.mark.parametrize("name", NAMES)
def test_same_rows_for_any_shuffle_width(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for width in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", width)
            results.append(sorted(map(str, getattr(q, name)(spark, folder).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
