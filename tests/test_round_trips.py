"""Writers and readers give back what was written."""

import os

from pyspark.sql import functions as F

from quarry.functions.checks import REVIEW_CELLS
from quarry.operators import words
from quarry.sources import fasta, sinks
from quarry.sources.reviews import read_review_files, read_review_lines, render_review_lines, write_review_lines
from quarry.sources.sequences import sequence_records

SCHEMA = "line_id bigint, " + ", ".join(f"{c} string" for c in REVIEW_CELLS)


def test_flat_review_lines_round_trip(spark, tmp_folder):
    # Made-up rows: a quoted title, empty and null cells, a CR and a U+000E inside cells.
    rows = [
        (0, "1", '"quoted', "1.0", "7", "", "0/0", "5.0", "1", "s", "text, with comma"),
        (1, "2", None, "2.0", "8", "p", "1/2", "4.0", "2", None, None),
        (2, "3", "t", "3.0", "9", "p", "0/0", "3.0", "3", "s", "two\rparts"),
        (3, "4", "t", "4.0", "9", "p", "0/0", "3.0", "3", "s", "shift\u000eout"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    lines, rejected = render_review_lines(df)
    assert sorted(r["line_id"] for r in rejected.collect()) == [2, 3]
    for r in lines.collect():
        assert r["line"].count("\u000e") == 9
    path = f"{tmp_folder}/flat"
    write_review_lines(lines, path)
    back = read_review_lines(spark, path).collect()
    expected = [tuple("" if v is None else v for v in row[1:]) for row in rows[:2]]
    assert [tuple(r) for r in back] == expected
    numbered = read_review_files(spark, path).orderBy("line_id").collect()
    assert [r["line_id"] for r in numbered] == [0, 1] and numbered[0]["title"] == '"quoted'


def test_fasta_flatten_round_trip(spark):
    lines = [">sp|A|x, y", "MKV", "LL", ">sp|B|Ä clash", "QQ", ">tr|C|z", ""]
    df = spark.createDataFrame([("f.fa", i, x) for i, x in enumerate(lines)], "file string, line_no bigint, line string")
    entries = fasta.fasta_entries(df)
    flat, rejected = fasta.flatten_entries(entries)
    assert [r["entry_no"] for r in rejected.collect()] == [1]
    flat_rows = flat.orderBy("entry_no").select(F.col("entry_no").alias("line_id"), "line")
    recs, bad = sequence_records(flat_rows)
    got = {r["line_id"]: (r["header"], r["sequence"]) for r in recs.collect()}
    want = {r["entry_no"]: (r["header"], r["sequence"]) for r in entries.where(F.col("entry_no") != 1).collect()}
    assert got == want and bad.count() == 0


def test_count_layouts(spark, tmp_folder):
    df = spark.createDataFrame([("(a,b) x",), ("x\tx",)], "line string")
    counts = words.word_counts(df, "whitespace")
    for layout, want in {"spark": {"((a,b),1)", "(x,3)"}, "hadoop": {"(a,b)\t1", "x\t3"}, "pig": {"1\t(a,b)", "3\tx"}}.items():
        path = os.path.join(tmp_folder, layout)
        sinks.write_counts(counts, path, layout)
        assert {r["value"] for r in spark.read.text(path).collect()} == want
