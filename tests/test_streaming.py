"""Streaming jobs: results equal the batch jobs across restarts and arrivals."""

import os

import pytest

from quarry.operators import words
from quarry.streaming.aggregates import stream_product_means, stream_residue_counts, stream_word_counts
from quarry.streaming.review_etl import run_incremental_etl


def write(root, name, lines):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_word_counts_survive_restarts(spark, tmp_folder):
    src, state = f"{tmp_folder}/in", f"{tmp_folder}/state"
    batches = [["a b a", "", "c\td"], ["b  b\r", "e"], ["a"]]
    for i, lines in enumerate(batches):
        write(src, f"part-{i}.txt", lines)
        # Each call is a fresh start that resumes from the checkpoint.
        result = as_dict(stream_word_counts(spark, src, state), "word", "count")
    assert result == {"a": 3, "b": 3, "c": 1, "d": 1, "e": 1}
    # A run with no new files changes nothing.
    assert as_dict(stream_word_counts(spark, src, state), "word", "count") == result
    all_lines = spark.createDataFrame([(x,) for b in batches for x in b], "line string")
    assert as_dict(words.word_counts(all_lines, "whitespace"), "word", "count") == result


def test_residue_counts_with_quarantine(spark, tmp_folder):
    src, state = f"{tmp_folder}/in", f"{tmp_folder}/state"
    write(src, "a.txt", ["sp|A|xÄAAC", "no separator"])
    stream_residue_counts(spark, src, state)
    write(src, "b.txt", ["sp|B|yÄCCaÄextra"])
    got = as_dict(stream_residue_counts(spark, src, state, max_files=1), "residue", "count")
    assert got == {"A": 2, "C": 3, "a": 1}
    assert spark.read.parquet(f"{state}/quarantine").count() == 1


def test_product_means_stream(spark, tmp_folder):
    src, state = f"{tmp_folder}/in", f"{tmp_folder}/state"
    sep = "\u000e"

    def line(product, user, score):
        return sep.join([product, "t", "1", user, "p", "0/0", score, "1", "s", "x"])

    write(src, "a.txt", [line("1", "1", "4.0"), line("1", "2", "2.0"), line("x", "1", "3.0")])
    stream_product_means(spark, src, state, fmt="text")
    write(src, "b.txt", [line("1", "3", "3.0"), line("2", "1", "5")])
    got = {r["product_id"]: (r["review_count"], r["mean_rating"]) for r in stream_product_means(spark, src, state, fmt="text").collect()}
    assert got == {1: (3, 3.0), 2: (1, 5.0)}
    assert spark.read.parquet(f"{state}/quarantine").count() == 1


LAYOUT = [("product/productId", "product_id", "STRING"), ("review/userId", "user_id", "STRING"),
          ("review/score", "rating", "DOUBLE")]


def test_incremental_etl_matches_one_pass(spark, tmp_folder):
    # Made-up dump files, including a bad score, a line without a colon and no final separator.
    from quarry.plans.review_etl import review_etl_job
    from quarry.sources.text import read_lines

    src, state = f"{tmp_folder}/dump", f"{tmp_folder}/state"
    files = {
        "d0.txt": ["product/productId: P1", "review/userId: U1", "review/score: 4.0", "",
                   "product/productId: P2", "review/userId: U1", "review/score: five", ""],
        "d1.txt": ["product/productId: P2", "review/userId: U2", "review/score: 2.0", "",
                   "broken line", "product/productId: P3", "review/userId: U1"],
        "d2.txt": ["product/productId: P1", "review/userId: U3", "review/score: 1.0"],
    }
    names = sorted(files)
    write(src, names[0], files[names[0]])
    run_incremental_etl(spark, src, state, LAYOUT)
    for name in names[1:]:
        write(src, name, files[name])
    got = run_incremental_etl(spark, src, state, LAYOUT)
    once = review_etl_job(read_lines(spark, src), LAYOUT, f"{tmp_folder}/batch")
    cols = ["record_no", "product_id", "user_id", "rating"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, once.select(*cols).collect()))
    assert got.count() == 5


def test_incremental_batch_replay_is_idempotent(spark, tmp_folder):
    """A batch run twice with the same id (as after a crash) leaves the same tables."""
    from quarry.streaming.review_etl import _process, flat_reviews_so_far

    src, state = f"{tmp_folder}/dump", f"{tmp_folder}/state"
    # Made-up dump files.
    write(src, "d0.txt", ["product/productId: P1", "review/userId: U1", "review/score: 4.0", ""])
    write(src, "d1.txt", ["product/productId: P2", "review/userId: U1", "review/score: 2.0"])
    handle = _process(spark, src, state, LAYOUT)
    batch0 = spark.createDataFrame([(f"file://{src}/d0.txt",)], "path string")
    batch1 = spark.createDataFrame([(f"file://{src}/d1.txt",)], "path string")
    handle(batch0, 0)
    handle(batch0, 0)  # replay
    fresh = _process(spark, src, state, LAYOUT)  # a restarted run keeps no memory of earlier batches
    fresh(batch1, 1)
    fresh(batch1, 1)  # replay
    rows = sorted(map(tuple, flat_reviews_so_far(spark, state).select("record_no", "product_id", "user_id").collect()))
    assert rows == [(0, 0, 0), (1, 1, 0)]
    assert spark.read.parquet(f"{state}/dictionary").count() == 3


def test_streams_over_no_files_give_empty_tables(spark, tmp_folder):
    os.makedirs(f"{tmp_folder}/empty")
    got = stream_word_counts(spark, f"{tmp_folder}/empty", f"{tmp_folder}/state")
    assert got.columns == ["word", "count"] and got.count() == 0


def test_incremental_etl_with_no_files(spark, tmp_folder):
    os.makedirs(f"{tmp_folder}/dump")
    got = run_incremental_etl(spark, f"{tmp_folder}/dump", f"{tmp_folder}/state", LAYOUT)
    assert got.columns == ["record_no", "product_id", "user_id", "rating"] and got.count() == 0


def test_old_files_count(spark, tmp_folder):
    src, state = f"{tmp_folder}/text", f"{tmp_folder}/state"
    write(src, "new.txt", ["a b"])
    stream_word_counts(spark, src, state)
    write(src, "old.txt", ["a"])
    month_ago = os.path.getmtime(f"{src}/new.txt") - 30 * 86400
    os.utime(f"{src}/old.txt", (month_ago, month_ago))
    assert dict(map(tuple, stream_word_counts(spark, src, state).collect())) == {"a": 2, "b": 1}


def test_stream_reads_a_table_of_part_files(spark, tmp_folder):
    from quarry.plans.table_queries import streaming_word_count

    rows = [("f", i, f"w{i % 3}") for i in range(9)]
    df = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    df.repartition(3).write.parquet(f"{tmp_folder}/corpus_lines.parquet")
    got = dict(map(tuple, streaming_word_count(spark, tmp_folder).collect()))
    assert got == {"w0": 3, "w1": 3, "w2": 3}


@pytest.fixture()
def nothing_cached(spark):
    """Release what earlier tests left cached, such as the factors of fitted models, which Spark only frees some time later."""
    for rdd in list(spark._jsc.getPersistentRDDs().values()):
        rdd.unpersist()


def test_waiting_dump_files_are_numbered_by_name(spark, tmp_folder, nothing_cached):
    # Made-up dump files whose modification times run against their names.
    src = f"{tmp_folder}/dump"
    for i, name in enumerate(["a!b.txt", "a b.txt", "c.txt"]):
        write(src, name, [f"product/productId: P{name[:3]}", "review/userId: U"])
        os.utime(f"{src}/{name}", (1e9 - i, 1e9 - i))
    got = run_incremental_etl(spark, src, f"{tmp_folder}/state", LAYOUT)
    assert sorted(map(tuple, got.select("record_no", "product_id").collect())) == [(0, 0), (1, 1), (2, 2)]
    assert not spark._jsc.getPersistentRDDs()
