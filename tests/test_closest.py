"""Nearest sequences against comparing every pair."""

import random

import pytest

from quarry.operators import closest
from quarry.operators.closest import closest_entries


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def faulty(rng, text, edits):
    for _ in range(edits):
        i = rng.randrange(len(text))
        text = text[:i] + rng.choice(["", rng.choice("ACDK"), text[i] + rng.choice("ACDK")]) + text[i + 1 :]
    return text


@pytest.mark.parametrize("percent", [3, 10])
def test_matches_equal_brute_force(spark, percent):
    # Made-up sequences: near copies at, below and beyond the allowed distance, repetitive ones, short ones and one in other letters.
    rng = random.Random(percent)
    base = ["".join(rng.choices("ACDEFGHIKL", k=n)) for n in (1, 9, 33, 34, 35, 66, 67, 100, 134, 210, 300)]
    base += ["Q" * 120, "QN" * 60, "Q" * 60 + base[5], "äöü" * 40, base[7].lower()]
    entries = [*base, *base[5:8]]
    entries += [faulty(rng, t, rng.randint(1, 4)) for t in base if len(t) > 30 for _ in range(3)]
    queries = [faulty(rng, t, rng.randint(0, 1 + len(t) * percent // 100)) for t in entries for _ in range(2)]
    queries += [base[3], base[3][1:], "Q" * 117, "ZZZ"]
    entries = [(1_000 - i, t) for i, t in enumerate(entries)]
    expected = set()
    for i, q in enumerate(queries):
        near = min(((distance(q, t), n) for n, t in entries), default=None)
        if q and near[0] <= len(q) * percent // 100:
            expected.add((i, near[1], near[0]))
    schema = "line_id bigint, sequence string"
    entries = spark.createDataFrame([*entries, (1, ""), (2, None)], schema)
    sought = spark.createDataFrame([*enumerate(queries), (900, ""), (901, None)], schema)
    got = [tuple(r) for r in closest_entries(sought, entries, percent).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 40
    assert closest_entries(sought, entries.limit(0)).count() == closest_entries(sought.limit(0), entries).count() == 0


def test_small_tables_are_compared_by_all_tasks(spark, monkeypatch):
    # Made-up sequences, few enough to fit one task.
    rng = random.Random(1)
    entries = spark.createDataFrame([(i, "".join(rng.choices("ACDEFGHIKL", k=80))) for i in range(300)], "line_id bigint, sequence string")
    keep, tasks = closest.materialize, {}

    def watched(df, path=None, name="table"):
        plan = df._jdf.queryExecution().executedPlan().toString()
        tasks[name] = plan.count("REPARTITION_BY_NUM")
        # Lines of a plan run from the last step to the first.
        assert "levenshtein" not in plan.partition("REPARTITION_BY_NUM")[2]
        return keep(df, path, name)

    monkeypatch.setattr(closest, "materialize", watched)
    sought = entries.selectExpr("line_id", "concat(substr(sequence, 1, 40), substr(sequence, 42)) AS sequence")
    assert {tuple(r) for r in closest_entries(sought, entries).collect()} == {(i, i, 1) for i in range(300)}
    assert tasks["seeds"] and tasks["candidates"] and tasks["closest"]
