"""Similar products against brute force, also with users who rated every product."""

import numpy as np
import pytest

from quarry.operators import recommend, similar
from quarry.session import materialize


def brute_force(rated, k):
    users = {}
    for u, p in rated:
        users.setdefault(p, set()).add(u)
    out = set()
    for p, own in users.items():
        scored = [(-len(own & s) / len(own | s), q, len(own & s)) for q, s in users.items() if q != p and own & s]
        out |= {(p, i + 1, q, n, -s) for i, (s, q, n) in enumerate(sorted(scored)[:k])}
    return out


@pytest.mark.parametrize("many", [0, 5, 1_000])
def test_shared_users_match_brute_force(spark, monkeypatch, many):
    monkeypatch.setattr(similar, "BLOCK_PRODUCTS", 25)
    rng = np.random.default_rng(5)
    rated = {(int(u), int(p)) for u, p in zip(rng.integers(0, 60, 500), rng.zipf(1.4, 500) % 120)}
    rated |= {(1_000, p) for p in range(120)} | {(1_001, p) for p in range(0, 120, 3)} | {(1_002, 7)}
    df = spark.createDataFrame([*rated, *list(rated)[:50]], "user_id int, product_id int")
    got = {tuple(r) for r in similar.co_reviewed(df, k=4, many=many).collect()}
    assert got == brute_force(rated, 4)
    assert similar.co_reviewed(df.limit(0)).count() == 0


def test_products_with_the_same_active_users_are_compared_as_one(spark, monkeypatch):
    # Made-up ratings: two users rated nearly everything, most of which nobody else did.
    rated = {(u, p) for u in (1, 2) for p in range(u, 600)} | {(u, p) for u in range(10, 40) for p in (u, u + 1, 599)}
    facing, compared = similar._facing_blocks, []

    def counting(rows, key):
        compared.append(rows.count())
        return facing(rows, key)

    monkeypatch.setattr(similar, "_facing_blocks", counting)
    monkeypatch.setattr(similar, "_PAIRS_AT_ONCE", 50)
    got = {tuple(r) for r in similar.co_reviewed(spark.createDataFrame([*rated], "user_id int, product_id int"), k=5).collect()}
    assert got == brute_force(rated, 5)
    assert compared == [5]


def test_factor_lists_reach_the_exact_ones(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_PRODUCTS", 300)
    # Made-up factors: one common direction, groups of similar products, copies and a product without any.
    rng = np.random.default_rng(2)
    groups = rng.normal(size=(60, 12)) * 0.4
    vectors = np.concatenate([2 + groups[rng.integers(0, 60, 5_000)] + rng.normal(size=(5_000, 12)) * 0.15, np.ones((900, 12)), np.zeros((1, 12))])
    vectors = vectors.astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id int, features array<float>")
    k = 10
    got = {}
    for r in similar.similar_by_factors(df, k, bucket_products=400).collect():
        got.setdefault(r["product_id"], []).append((r["rank"], r["similar_product_id"], r["similarity"]))
    unit = vectors[:-1].astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    cosine = unit @ unit.T
    np.fill_diagonal(cosine, -2)
    exact = -np.sort(-cosine, axis=1)[:, :k]
    reached = 0
    for p, found in got.items():
        found.sort()
        assert [r for r, _, _ in found] == list(range(1, len(found) + 1)) and len({q for _, q, _ in found}) == len(found)
        assert all(abs(cosine[p, q] - s) < 1e-6 for _, q, s in found)
        reached += sum(s >= exact[p, r - 1] - 0.0005 for r, _, s in found)
    assert reached >= 0.9 * exact.size and len(vectors) - 1 not in got
    assert similar.similar_by_factors(df.limit(0)).count() == 0
    # Few products share one bucket, so their lists are exact.
    few = similar.similar_by_factors(df.where("id < 50"), k=3).collect()
    cosine = cosine[:50, :50]
    assert len(few) == 150 and all(abs(-np.sort(-cosine[r["product_id"]])[r["rank"] - 1] - r["similarity"]) < 1e-6 for r in few)


def test_equal_scores_are_listed_by_product(spark):
    # Products 100 to 139 are rated alike by one user only, so the model scores them alike for everyone.
    rows = [(1, p, 5.0) for p in range(100, 140)] + [(u, p, 3.0 + (u + p) % 2) for u in range(1, 9) for p in range(6)]
    train = spark.createDataFrame(rows, "user_id int, product_id int, rating double")
    model = recommend.fit_als(train)
    top = recommend.top_products_per_user(model, train).where("user_id = 2").orderBy("rank").collect()
    assert [r["product_id"] for r in top] == list(range(100, 110))


def test_hits_match_lists_built_for_every_user(spark):
    rng = np.random.default_rng(8)
    rows = [(int(u), int(p), s) for u, p, s in zip(rng.integers(0, 40, 900), rng.zipf(1.3, 900) % 60, rng.choice(["train", "validation"], 900))]
    labelled = spark.createDataFrame(rows, "user_id int, product_id int, split string")
    train = [(u, p) for u, p, s in rows if s == "train"]
    often = {p: [q for _, q in train].count(p) for _, p in train}
    popular = sorted(often, key=lambda p: (-often[p], p))
    seen, users = set(train), {u for u, _ in train}
    targets = {(u, p) for u, p, s in rows if s == "validation" and (u, p) not in seen and u in users and p in often}
    lists = [(u, p) for u in users for p in sorted(often) if (u, p) not in seen][::3]
    in_popular = sum(p in [q for q in popular if (u, q) not in seen][:5] for u, p in targets)
    got = recommend.recommendation_hits(labelled, spark.createDataFrame(lists, "user_id int, product_id int"), k=5).first()
    hits = len(targets & set(lists))
    assert tuple(got) == (len({u for u, _ in targets}), len(targets), hits, in_popular, hits / len(targets), in_popular / len(targets))
    assert tuple(recommend.recommendation_hits(labelled.limit(0), labelled.limit(0)).first()) == (0, 0, 0, 0, None, None)


def test_crowded_factors_fill_cells_about_equally(spark, monkeypatch):
    # Made-up factors that lie almost on one line, so all planes part them alike.
    rng = np.random.default_rng(6)
    vectors = np.ones((4_000, 6)) + rng.normal(size=(4_000, 1)) * np.linspace(-0.5, 0.5, 6) + rng.normal(size=(4_000, 6)) * 0.001
    tables = {}

    def kept(df, name):
        tables[name] = materialize(df, name=name)
        return tables[name]

    monkeypatch.setattr(similar, "materialize", kept)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id int, features array<float>")
    similar.similar_by_factors(df, 3, tables=2, bucket_products=250)
    sizes = [r["count"] for r in tables["buckets"].groupBy("bucket").count().collect()]
    assert sum(sizes) == 2 * 4_000 and max(sizes) <= 2 * 250
