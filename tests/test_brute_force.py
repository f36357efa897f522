"""Random inputs compared with plain Python versions of the same rules.

Each hypothesis example is a whole batch of made-up lines, so Spark runs a
few jobs rather than one per string.
"""

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.numbers import half_up_2dp
from quarry.functions.sequences import legacy_run, longest_run
from quarry.functions.text import tokens
from quarry.sources import dump, fasta

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
ALPHABET = st.sampled_from(list(" \t\r\f,\"()*abAé\u00a0x:"))
LINES = st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=40)


def py_tokens(text, tokenizer):
    if tokenizer == "space":
        return text.split(" ")
    if tokenizer == "space_trimmed":
        if text == "":
            return [""]
        parts = text.split(" ")
        while parts and parts[-1] == "":
            parts.pop()
        return parts
    if tokenizer == "whitespace":
        return [t for t in re.split(r"[ \t\n\r\f]+", text) if t]
    return [t for t in re.split(r'[ ",()*]+', text) if t]


@SETTINGS
@given(LINES)
def test_tokenizers_match_python(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    cols = [tokens(F.col("line"), t).alias(t) for t in ("space", "space_trimmed", "whitespace", "punctuation")]
    for row in df.select("i", "line", *cols).collect():
        for t in ("space", "space_trimmed", "whitespace", "punctuation"):
            assert row[t] == py_tokens(row["line"], t), (t, row["line"])


def py_runs(s):
    best = legacy = 0
    i = 0
    while i < len(s):
        j = i
        while j < len(s) and s[j] == s[i]:
            j += 1
        best = max(best, j - i)
        legacy = max(legacy, (j - i) - (0 if i == 0 else 1))
        i = j
    return best, legacy


@SETTINGS
@given(st.lists(st.text(st.sampled_from(list("AAKKaQ*")), max_size=30), min_size=1, max_size=40))
def test_runs_match_python(spark, seqs):
    df = spark.createDataFrame([(s,) for s in seqs], "sequence string")
    for row in df.select("sequence", longest_run(F.col("sequence")).alias("a"), legacy_run(F.col("sequence")).alias("b")).collect():
        assert (row["a"], row["b"]) == py_runs(row["sequence"])


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5000), st.integers(1, 400)), min_size=1, max_size=40))
def test_half_up_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "num long, den long")
    for row in df.select("num", "den", half_up_2dp(F.col("num") / F.lit(8), F.col("den")).alias("t")).collect():
        exact = Decimal(row["num"]) / Decimal(8) / Decimal(row["den"])
        assert row["t"] == str(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


DUMP_LINE = st.one_of(
    st.sampled_from(["", "  ", "\t", "\r", "no colon", "k: v", "product/productId: P", "a:b:c", "x:  y  \r"]),
    st.text(st.sampled_from(list("ab: \t")), max_size=6),
)


def py_records(files):
    out = []
    for name in sorted(files):
        current = None
        for i, raw in enumerate(files[name]):
            line = raw[:-1] if raw.endswith("\r") else raw
            if line.strip() == "":
                current = None
                continue
            if current is None:
                current = [name, i, []]
                out.append(current)
            if ":" in line:
                k, v = line.split(":", 1)
                current[2].append((k, v.strip()))
    return [(n, name, first, fields) for n, (name, first, fields) in enumerate(out)]


@SETTINGS
@given(st.dictionaries(st.sampled_from(["a.txt", "b.txt", "c/d.txt"]), st.lists(DUMP_LINE, max_size=25), min_size=1))
def test_dump_records_match_python(spark, files):
    rows = [(f, i, x) for f, lines in files.items() for i, x in enumerate(lines)]
    if not rows:
        return
    df = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    labelled = dump.dump_lines_with_records(df, block_rows=4)
    got = sorted((r["record_no"], r["file"], r["first_line_no"], [tuple(f) for f in r["fields"]])
                 for r in dump.review_records(labelled).collect())
    assert got == py_records(files)


def py_fasta(lines):
    entries, cur = [], None
    for line in lines:
        if line.startswith(">"):
            cur = [line[1:].rstrip(), []]
            entries.append(cur)
        elif cur is not None:
            cur[1].append("".join(line.split()))
    return [(i, h, "".join(s)) for i, (h, s) in enumerate(entries)]


@SETTINGS
@given(st.lists(st.one_of(st.sampled_from([">h1", ">h|X|y \r", "", " "]), st.text(st.sampled_from(list("ACgt* \r")), max_size=8)), max_size=40))
def test_fasta_matches_python(spark, lines):
    if not lines:
        return
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file string, line_no bigint, line string")
    got = sorted((r["entry_no"], r["header"], r["sequence"]) for r in fasta.fasta_entries(df, block_rows=3).collect())
    assert got == py_fasta(lines)


def py_first_failure(cells):
    def trimmed(v):
        return v.strip(" \t\u00a0\u2003")

    def id_ok(v):
        t = trimmed(v)
        return re.fullmatch(r"[0-9]{1,10}", t) is not None and int(t) <= 2147483647

    def score_ok(v):
        t = trimmed(v)
        return re.fullmatch(r"[0-9]+(\.[0-9]+)?", t) is not None and Decimal(1) <= Decimal(t) <= Decimal(5)

    if any(v is None for v in cells.values()):
        return "short"
    if not id_ok(cells["product"]):
        return "product"
    if not id_ok(cells["user"]):
        return "user"
    if not score_ok(cells["score"]):
        return "score"
    if re.fullmatch(r"[0-9]+", trimmed(cells["time"])) is None:
        return "time"
    if any(re.search("[\u000e\r\n]", v) for v in cells.values()):
        return "delimiter"
    return None


CELL = st.one_of(st.none(), st.text(st.sampled_from(list("0123456789. \t\u00a0\u2003-e5")), max_size=12),
                 st.sampled_from(["2147483647", "2147483648", "5.0", "5.01", "0.9", "1", " 3.5 ", "4,0", "x\ny"]))


@SETTINGS
@given(st.lists(st.tuples(CELL, CELL, CELL, CELL), min_size=1, max_size=40))
def test_review_checks_match_python(spark, rows):
    from quarry.functions.checks import REVIEW_CELLS
    from quarry.operators.reviews import review_quarantine

    full = []
    for i, (product, user, score, time) in enumerate(rows):
        cells = {c: "v" for c in REVIEW_CELLS}
        cells.update(product=product, user=user, score=score, time=time)
        full.append((i, *[cells[c] for c in REVIEW_CELLS]))
    df = spark.createDataFrame(full, "line_id bigint, " + ", ".join(f"{c} string" for c in REVIEW_CELLS))
    got = {r["line_id"]: r["reason"] for r in review_quarantine(df).collect()}
    for row in full:
        want = py_first_failure(dict(zip(REVIEW_CELLS, row[1:])))
        assert got.get(row[0]) == want, (row, got.get(row[0]), want)
