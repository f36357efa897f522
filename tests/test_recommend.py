"""ALS invariants: factor sizes, dot-product predictions, cold-start rows, top-k rules."""

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import evaluation, recommend, top_products
from quarry.operators.recommend import AlsSettings


def planted(spark, users=40, products=30, seed=3):
    # Ratings with planted user and product effects, so the model has something to learn.
    rng = np.random.default_rng(seed)
    u_eff, p_eff = rng.normal(0, 1, users), rng.normal(0, 1, products)
    rows = []
    for u in range(users):
        for p in rng.choice(products, 12, replace=False):
            r = float(np.clip(np.round(3 + u_eff[u] + p_eff[p]), 1, 5))
            rows.append((len(rows), u, int(p), r))
    return spark.createDataFrame(rows, "line_id bigint, user_id int, product_id int, rating double")


def test_factors_and_predictions(spark):
    train = planted(spark)
    model = recommend.fit_als(train, AlsSettings(rank=4, reg_param=0.1, max_iter=8))
    fac = recommend.factors(model)
    assert {len(r["features"]) for r in fac.collect()} == {4}
    users = {r["id"]: np.array(r["features"]) for r in fac.where(F.col("kind") == "user").collect()}
    items = {r["id"]: np.array(r["features"]) for r in fac.where(F.col("kind") == "product").collect()}
    rows = spark.createDataFrame([(0, 1, 2, 3.0), (1, 999, 2, 3.0), (2, 1, 999, 3.0)],
                                 "line_id bigint, user_id int, product_id int, rating double")
    pred = recommend.predict(model, rows).collect()
    assert [r["line_id"] for r in pred] == [0]
    assert abs(pred[0]["prediction"] - float(users[1] @ items[2])) < 1e-4 * max(1.0, abs(pred[0]["prediction"]))
    scored = recommend.predict(model, train)
    e = evaluation.prediction_errors(scored).first()
    std = train.agg(F.stddev_pop("rating")).first()[0]
    assert e["mae"] <= e["rmse"] < std


def test_top_products_skip_rated_and_are_ordered(spark):
    train = planted(spark)
    model = recommend.fit_als(train, AlsSettings(rank=4, reg_param=0.1, max_iter=5))
    top = recommend.top_products_per_user(model, train, k=5).collect()
    rated = {(r["user_id"], r["product_id"]) for r in train.collect()}
    by_user = {}
    for r in top:
        assert (r["user_id"], r["product_id"]) not in rated
        by_user.setdefault(r["user_id"], []).append((r["rank"], r["score"], r["product_id"]))
    assert len(by_user) == 40
    for recs in by_user.values():
        recs.sort()
        assert [x[0] for x in recs] == list(range(1, 6))
        assert all(a[1] >= b[1] for a, b in zip(recs, recs[1:]))
        assert len({x[2] for x in recs}) == 5


def test_grid_search_keeps_best(spark):
    data = planted(spark)
    train, validation = data.where(F.col("line_id") % 5 != 0), data.where(F.col("line_id") % 5 == 0)
    grid = recommend.grid((2, 4), (0.1, 10.0), (3,))
    metrics, best, index = recommend.grid_search(train, validation, grid)
    rows = metrics.orderBy("candidate").collect()
    assert [r["candidate"] for r in rows] == [0, 1, 2, 3]
    assert len({r["n_scored"] for r in rows}) == 1
    finite = [(r["rmse"], r["candidate"]) for r in rows if r["rmse"] == r["rmse"]]
    assert index == min(finite)[1]


def test_holdout_model_laws_on_tables(spark, data_dir):
    from quarry.plans import table_queries as q

    folder = f"{data_dir}/sf0.01"
    fac = q.als_fit(spark, folder).collect()
    users = {r["id"]: np.array(r["features"], dtype=float) for r in fac if r["kind"] == "user"}
    items = {r["id"]: np.array(r["features"], dtype=float) for r in fac if r["kind"] == "product"}
    assert {len(r["features"]) for r in fac} == {12}
    assert all(np.isfinite(r["features"]).all() for r in fac)
    splits = {r["line_id"]: r["split"] for r in q.split_holdout(spark, folder).collect()}
    ratings = {r["line_id"]: r for r in q.rating_triples(spark, folder).collect()}
    train = [ratings[i] for i, s in splits.items() if s == "train"]
    assert set(users) == {r["user_id"] for r in train} and set(items) == {r["product_id"] for r in train}
    errors = [float(users[r["user_id"]] @ items[r["product_id"]]) - r["rating"] for r in train]
    assert np.sqrt(np.mean(np.square(errors))) < np.std([r["rating"] for r in train])
    pred = {r["line_id"]: r for r in q.als_predict(spark, folder).collect()}
    expected = {i for i, s in splits.items() if s == "validation"
                and ratings[i]["user_id"] in users and ratings[i]["product_id"] in items}
    assert set(pred) == expected
    for r in pred.values():
        dot = float(users[r["user_id"]] @ items[r["product_id"]])
        assert abs(r["prediction"] - dot) <= 1e-4 * max(1.0, abs(dot))


def test_top_products_match_brute_force(spark, data_dir):
    """Every user's top 10 unrated products equal an exhaustive scoring of all products."""
    from quarry.plans import table_queries as q

    folder = f"{data_dir}/sf0.001"
    fac = q.als_fit(spark, folder).collect()
    users = {r["id"]: np.array(r["features"], dtype=np.float32) for r in fac if r["kind"] == "user"}
    items = {r["id"]: np.array(r["features"], dtype=np.float32) for r in fac if r["kind"] == "product"}
    splits = {r["line_id"]: r["split"] for r in q.split_holdout(spark, folder).collect()}
    rated = {(r["user_id"], r["product_id"]) for r in q.rating_triples(spark, folder).collect()
             if splits.get(r["line_id"]) == "train"}
    got = {}
    for r in q.als_top_products_per_user(spark, folder).collect():
        got.setdefault(r["user_id"], []).append((r["rank"], r["product_id"], r["score"]))
    assert set(got) == set(users)
    for u, vec in users.items():
        scored = sorted(((-float(vec @ f), p) for p, f in items.items() if (u, p) not in rated))
        want = [p for _, p in scored[:10]]
        mine = [p for _, p, _ in sorted(got[u])]
        assert mine == want, (u, mine, want)
        assert np.allclose([s for _, _, s in sorted(got[u])], [-s for s, _ in scored[:10]], rtol=1e-4)


def test_new_users_get_the_direct_solution(spark):
    train = planted(spark)
    model = recommend.fit_als(train, AlsSettings(rank=4, reg_param=0.1, max_iter=5), blocks=3)
    # User 103 rated everything, 104 only a product unknown to the model; 100 and 101 rated alike in another order.
    rated = {100: [(3, 5.0), (4, 1.0), (3, 2.0)], 101: [(3, 2.0), (3, 5.0), (4, 1.0)], 102: [(7, 4.0), (999, 1.0)]}
    rated |= {103: [(p, 3.0) for p in range(30)], 104: [(999, 5.0)]}
    rows = [(u, p, r) for u, own in rated.items() for p, r in own]
    ratings = spark.createDataFrame(rows, "user_id int, product_id int, rating double").repartition(5)
    items = {r["id"]: np.array(r["features"], dtype=float) for r in model.itemFactors.collect()}
    got = {}
    for r in recommend.recommend_to_new_users(model, ratings, k=6).orderBy("user_id", "rank").collect():
        got.setdefault(r["user_id"], []).append(tuple(r)[1:])
    assert set(got) == {100, 101, 102} and got[100] == got[101]
    for user, lists in got.items():
        known = [(items[p], r) for p, r in rated[user] if p in items]
        a = np.vstack([[p for p, _ in known], np.sqrt(0.1 * len(known)) * np.eye(4)])
        x = np.linalg.lstsq(a, np.array([r for _, r in known] + [0.0] * 4), rcond=None)[0]
        scores = sorted((-float(x @ f), p) for p, f in items.items() if p not in dict(rated[user]))[:6]
        assert [(rank, n, p) for rank, n, p, _ in lists] == [(i + 1, len(known), p) for i, (_, p) in enumerate(scores)]
        assert np.allclose([s for *_, s in lists], [-s for s, _ in scores], atol=1e-4)
    assert recommend.recommend_to_new_users(model, ratings.limit(0)).count() == 0


def test_top_products_over_many_shelves_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_products, "SHELF_PRODUCTS", 40)
    monkeypatch.setattr(top_products, "SHELF_USERS", 7)
    # Made-up factors; user 0 rated all but three products, and products 300 to 329 are alike.
    rng = np.random.default_rng(4)
    items = np.concatenate([rng.normal(size=(300, 4)) + 0.5, np.ones((30, 4))]).astype(np.float32)
    users = (rng.normal(size=(50, 4)) + 0.3).astype(np.float32)
    rated = {(0, p) for p in range(327)} | {(u, int(p)) for u in range(1, 50) for p in rng.integers(0, 330, u)}
    tables = [spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id int, features array<float>") for x in (users, items)]
    got = top_products.best_products(*tables, spark.createDataFrame([*rated], "user_id int, product_id int"), k=5)
    lists = {}
    for r in got.orderBy("user_id", "rank").collect():
        lists.setdefault(r["user_id"], []).append(r["product_id"])
    scores = np.einsum("ud,pd->up", users, items, dtype=np.float64).astype(np.float32)
    for u in range(50):
        assert lists[u] == sorted((p for p in range(330) if (u, p) not in rated), key=lambda p: (-scores[u, p], p))[:5]


def test_new_users_get_the_same_lists_over_several_shelves(spark, monkeypatch):
    model = recommend.fit_als(planted(spark), AlsSettings(rank=4, reg_param=0.1, max_iter=5), blocks=3)
    ratings = spark.createDataFrame([(100 + i, (7 * i + j) % 30, 1.0 + (i + j) % 5) for i in range(12) for j in range(i + 1)],
                                    "user_id int, product_id int, rating double")
    whole = sorted(recommend.recommend_to_new_users(model, ratings, k=4).collect())
    monkeypatch.setattr(top_products, "SHELF_PRODUCTS", 9)
    assert len(whole) == 12 * 4 and sorted(recommend.recommend_to_new_users(model, ratings, k=4).collect()) == whole


def test_features_of_new_users_add_up_over_batches_and_shuffle_only_ratings(spark, monkeypatch):
    # Made-up factors and ratings; users 1 and 2 rated alike, and null stands for ratings without a user.
    rng = np.random.default_rng(6)
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(40, 3)))], "id int, features array<float>")
    own = [(int(p), float(x)) for p, x in zip(rng.integers(0, 40, 30), rng.integers(1, 6, 30), strict=True)]
    rows = [(u, p, x) for u in (1, 2) for p, x in own] + [(u, u % 40, 4.0) for u in range(3, 60)] + [(None, 5, 2.0)]
    ratings = spark.createDataFrame(rows, "user_id int, product_id int, rating double").repartition(3)
    whole = recommend.features_of_new_users(items, ratings)
    # No sums are built before the shuffle: each would have one number per pair of features.
    assert "Aggregate" not in whole._jdf.queryExecution().executedPlan().toString()
    expected = {r["id"]: (r["features"], r["known_ratings"]) for r in whole.collect()}
    assert len(expected) == 60 and expected[1] == expected[2] and expected[1][1] == 30 and None in expected
    monkeypatch.setattr(recommend, "_RATINGS_AT_ONCE", 7)
    got = recommend.features_of_new_users(items, ratings).collect()
    assert len(got) == 60 and {r["id"]: (r["features"], r["known_ratings"]) for r in got} == expected
