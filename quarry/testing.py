"""Helpers to compare Spark results with DuckDB oracles as bags of rows."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

TABLES = ("review_flat", "review_dump", "review_keys", "corpus_lines", "fasta_lines", "protein_lines")


def normalize(value, digits: int = 6):
    """Make a value comparable across engines: round floats, tuple-ize lists and structs."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) + 0.0
    if isinstance(value, dict):
        return tuple((k, normalize(v, digits)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, normalize(v, digits)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if hasattr(value, "__float__") and not isinstance(value, (int, bool)):
        return round(float(value), digits) + 0.0
    return value


def bag(rows: Iterable, digits: int = 6) -> Counter:
    return Counter(tuple(normalize(v, digits) for v in row) for row in rows)


def duckdb_rows(folder: str, sql: str):
    """Run oracle SQL over the project tables of ``folder`` (Parquet views)."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def diff(spark_rows, oracle_rows, digits: int = 6, show: int = 5) -> str:
    """Empty string when both bags agree, else a short description of the difference."""
    a, b = bag(spark_rows, digits), bag(oracle_rows, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return f"spark-only {sum((a - b).values())}: {only_a}\noracle-only {sum((b - a).values())}: {only_b}"
