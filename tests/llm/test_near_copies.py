"""Near copies against a comparison of all pairs."""

import random

from quarry.llm.near_copies import near_copies

SCHEMA = "doc_id long, text string, score string, component string"


def expected(rows):
    sets = {}
    for doc_id, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {(i, len(s), root(i)) for i, s in sets.items()}


def test_near_copies_match_all_pairs(spark):
    # Invented word lists: changed copies, a shared passage, short, empty, null and very long texts.
    r = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    passage = r.choices(words, k=60)
    texts = [None, "", "  ", "One two", "one TWO", "a b c d e", "a b c d e f", " ".join(r.choices(words, k=20_000))]
    for _ in range(25):
        base = r.choices(words, k=r.choice([6, 9, 20, 60, 300])) + passage * r.randint(0, 1)
        for _ in range(r.randint(1, 6)):
            copy = [r.choice(words) if r.random() < r.choice([0, 0.01, 0.03, 0.06]) else w for w in base]
            texts.append(" ".join(copy[r.randint(0, 2) :]))
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)
    assert {tuple(x) for x in near_copies(df).collect()} == expected(rows)


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
