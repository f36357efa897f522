"""Approximate queries stay within their stated error bounds on the shared tables."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry.plans import table_queries as q


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def exact(folder, sql):
    con = duckdb.connect()
    for t in ("review_flat", "corpus_lines", "protein_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).fetchall()


def within(estimate, truth, rel=0.05):
    return math.floor(truth * (1 - rel)) <= estimate <= math.ceil(truth * (1 + rel))


def test_distinct_words_per_file(spark, folder):
    truth = dict(exact(folder, """SELECT file, count(DISTINCT w) FROM (
        SELECT file, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS w FROM corpus_lines) GROUP BY file"""))
    for r in q.approx_distinct_words(spark, folder).collect():
        assert within(r["approx_words"], truth.get(r["file"], 0)), r


def test_distinct_reviewers(spark, folder):
    rows = {r["product_id"]: r for r in q.approx_distinct_reviewers(spark, folder).collect()}
    truth = q.rating_triples(spark, folder).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("d"))
    truth = {r["product_id"]: (r["n"], r["d"]) for r in truth.collect()}
    assert set(rows) == set(truth)
    for pid, r in rows.items():
        assert r["review_count"] == truth[pid][0]
        assert within(r["approx_users"], truth[pid][1])


def rank_ok(sorted_values, value, q_level):
    n = len(sorted_values)
    h = math.ceil(q_level * n)
    return any(sorted_values[k - 1] == value for k in range(1, n + 1) if abs(k - h) <= 0.01 * n)


def test_median_rating_rank_error(spark, folder):
    by_product = {}
    for r in q.rating_triples(spark, folder).collect():
        by_product.setdefault(r["product_id"], []).append(r["rating"])
    for r in q.approx_product_median_rating(spark, folder).collect():
        values = sorted(by_product[r["product_id"]])
        assert r["review_count"] == len(values)
        assert rank_ok(values, r["median_rating"], 0.5)


def test_sequence_length_quantiles(spark, folder):
    lengths = sorted(len(r["sequence"]) for r in q.sequence_records_scan(spark, folder).collect())
    got = {r["quantile"]: r["length"] for r in q.approx_sequence_length_quantiles(spark, folder).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for level, value in got.items():
        assert rank_ok(lengths, value, level)


def test_frequent_words(spark, folder):
    counts = dict(exact(folder, """SELECT w, count(*) FROM (
        SELECT unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS w FROM corpus_lines) GROUP BY w"""))
    n = sum(counts.values())
    got = {r["word"]: r["approx_count"] for r in q.approx_frequent_words(spark, folder).collect()}
    for w, c in counts.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0009 * n:
            assert w not in got
    for w, a in got.items():
        assert counts[w] - 0.0001 * n <= a <= counts[w]
