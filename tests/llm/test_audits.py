"""Corpus audits against their SQL, on the shared tables and on odd rows."""

import random
from importlib import resources

import duckdb
import numpy as np
import pytest

from quarry.llm import filter_audit, source_divergence
from quarry.testing import diff

AUDITS = {
    "source_divergence": source_divergence.document_source_divergence,
    "filter_audit": filter_audit.document_filter_audit,
}


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    """Invented rows: null, empty, repeated and very long texts, null names, further columns."""
    r = random.Random(4)
    words = ["Same", "same", "élan", "世界", "x", "#", "longerthaneight", "longerthanei", "ABCDEFGH", "abcdefghi", "a1b", "\t", "\n"]
    rows = [(i, " ".join(r.choices(words, k=r.randint(0, 90))), r.choice(["aa", "bb", None]), r.choice(["s", "t", None, ""])) for i in range(300)]
    rows += [(400 + i, t, "aa", "s") for i, t in enumerate([None, "", "Same " * 50_000, "Same " * 50_000, "z" * 40_000, "z" * 40_000])]
    rows += [(None, "Same", "cc", "only"), (None, "Same", "cc", "u"), (7, rows[7][1], "aa", "s"), (7, rows[8][1], "aa", "s")]
    folder = str(tmp_path_factory.mktemp("audits"))
    documents = spark.createDataFrame([(*x, "n", 1) for x in rows], "doc_id long, text string, lang string, source string, part string, `row` int")
    labels = [(i, r.choice([0, 1, None]), r.choice([0, 1, None])) for i in [*range(0, 300, 3), 7, 7]]
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "made"])
@pytest.mark.parametrize("name", AUDITS)
def test_audit_matches_sql(spark, data_dir, odd_folder, name, scale):
    folder = odd_folder if scale == "made" else f"{data_dir}/{scale}"
    con = duckdb.connect()
    for table in ("documents", "labels"):
        files = f"{folder}/{table}.parquet" + ("/*.parquet" if scale == "made" else "")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')")
    expected = con.sql((resources.files("quarry.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8"))
    got = AUDITS[name](spark, folder)
    assert list(got.columns) == list(expected.columns)
    problem = diff([tuple(r) for r in got.collect()], expected.fetchall())
    assert not problem, problem


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert source_divergence.audit_sources(documents).count() == 0
    assert filter_audit.audit_filters(documents, labels).count() == 0


def test_pointers_are_sorted_by_their_words():
    r = random.Random(9)
    words = ["".join(r.choices("ab", k=r.choice([1, 7, 8, 9, 16, 17, 40]))).encode() for _ in range(3_000)] + [b"a" * 16, b"a" * 8] * 5
    ends = np.cumsum([len(w) for w in words])
    starts = ends - [len(w) for w in words]
    order, new = source_divergence.sort_pointers(np.frombuffer(b"".join(words), dtype=np.uint8), starts, ends)
    in_order = [words[i] for i in order]
    assert in_order == sorted(words)
    assert order.tolist() == sorted(range(len(words)), key=lambda i: (words[i], i))
    assert new.tolist() == [i == 0 or in_order[i] != in_order[i - 1] for i in range(len(words))]
