"""Tokenisers, word counts and the line reader on hand-made lines."""

import os
from collections import Counter

from pyspark.sql import functions as F

from quarry.functions.text import tokens
from quarry.operators import words
from quarry.sources.text import read_lines

# Five lines with double, leading and trailing spaces, a tab and punctuation.
LINES = ["a b  a ", "", " b\tc,(d)", "  ", 'A,b "c"*']


def counts(spark, tokenizer, lines=LINES):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    return {r["word"]: r["count"] for r in words.word_counts(df, tokenizer).collect()}


def test_space_keeps_every_empty_token(spark):
    assert counts(spark, "space") == {"": 7, "a": 2, "b": 1, "b\tc,(d)": 1, "A,b": 1, '"c"*': 1}


def test_space_trimmed_drops_trailing_empties(spark):
    assert counts(spark, "space_trimmed") == {"": 3, "a": 2, "b": 1, "b\tc,(d)": 1, "A,b": 1, '"c"*': 1}


def test_whitespace(spark):
    assert counts(spark, "whitespace") == {"a": 2, "b": 2, "c,(d)": 1, "A,b": 1, '"c"*': 1}


def test_first_tab_field_then_punctuation(spark):
    df = spark.createDataFrame([(x,) for x in LINES], "line string")
    fields = words.tsv_first_fields(df, keep=())
    got = {r["word"]: r["count"] for r in words.word_counts(fields.select(F.col("field").alias("line")), "punctuation").collect()}
    assert got == {"a": 2, "b": 3, "A": 1, "c": 1}


def test_empty_line_and_space_lines(spark):
    df = spark.createDataFrame([("",), ("   ",), ("x  ",)], "line string")
    rows = df.select(tokens(F.col("line"), "space").alias("s"), tokens(F.col("line"), "space_trimmed").alias("t")).collect()
    assert [r["s"] for r in rows] == [[""], ["", "", "", ""], ["x", "", ""]]
    assert [r["t"] for r in rows] == [[""], [], ["x"]]


def test_space_tokens_rejoin_to_the_line(spark):
    # Law: joining a line's words with single spaces gives back its text.
    lines = ["  lead", "trail  ", "a  b", "", " ", "x\u00a0y z"]
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file string, line_no bigint, line string")
    toks = words.token_rows(df, "space")
    back = toks.groupBy("line_no").agg(F.array_join(F.array_sort(F.collect_list(F.struct("token_index", "word"))).getField("word"), " ").alias("t"))
    assert {r["line_no"]: r["t"] for r in back.collect()} == dict(enumerate(lines))


def test_read_lines_numbers_lines_across_splits(spark, tmp_folder):
    root = os.path.join(tmp_folder, "docs")
    os.makedirs(os.path.join(root, "sub"))
    texts = {
        "a.txt": "".join(f"line {i} of a\n" for i in range(500)),
        "sub/b.txt": "first\r\n\r\n  \r\nlast\r\n",
        "c.txt": "no final newline",
    }
    for name, body in texts.items():
        with open(os.path.join(root, name), "w", newline="") as fh:
            fh.write(body)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
        rows = read_lines(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {(r["file"], r["line_no"]): r["line"] for r in rows}
    expected = {}
    for name, body in texts.items():
        for i, line in enumerate(body.split("\n")[:-1] if body.endswith("\n") else body.split("\n")):
            expected[(name, i)] = line[:-1] if line.endswith("\r") else line
    assert got == expected


def test_frequent_words_bounds(spark):
    # 10,000 tokens: "hot" 30, "warm" 12, "cool" 8, and many words seen once.
    lines = ["hot"] * 30 + ["warm"] * 12 + ["cool"] * 8 + [f"w{i}" for i in range(9950)]
    df = spark.createDataFrame([(x,) for x in lines], "line string").repartition(7)
    got = {r["word"]: r["approx_count"] for r in words.frequent_words(df, support=0.001, error=0.0001).collect()}
    exact = Counter(lines)
    n = len(lines)
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0009 * n:
            assert w not in got
    for w, a in got.items():
        assert exact[w] - 0.0001 * n <= a <= exact[w]


def test_file_names_come_back_as_they_are(spark, tmp_folder):
    from quarry.sources.text import read_lines

    names = ["a b.txt", "a!b.txt", "50%.txt", "x+y.txt", "é/ü.txt"]
    root = os.path.join(tmp_folder, "my files")
    for name in names:
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w", encoding="utf-8") as f:
            f.write("one\ntwo\n")
    got = {(r["file"], r["line_no"], r["line"]) for r in read_lines(spark, root).collect()}
    assert got == {(n, i, w) for n in names for i, w in enumerate(["one", "two"])}
