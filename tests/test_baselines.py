"""Bias baseline, column profile and organism report on small rows."""

import numpy as np
import pytest

from quarry.functions.checks import REVIEW_CELLS
from quarry.operators import biases
from quarry.operators.biases import fit_biases, predict_from_biases
from quarry.operators.reviews import column_profile
from quarry.plans import jobs
from quarry.plans.fasta_jobs import organism_job
from quarry.session import materialize

RATING = "user_id int, product_id int, rating double"


def solved(rows, penalty):
    """The biases from the normal equations of all unknowns at once."""
    users, products = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    design = np.zeros((len(rows), len(users) + len(products)))
    for i, (user, product, _) in enumerate(rows):
        design[i, users.index(user)] = design[i, len(users) + products.index(product)] = 1
    ratings = np.array([r[2] for r in rows])
    found = np.linalg.solve(design.T @ design + penalty * np.eye(design.shape[1]), design.T @ (ratings - ratings.mean()))
    return dict(zip(users, found, strict=False)), dict(zip(products, found[len(users) :], strict=True))


@pytest.mark.parametrize("penalty", [10.0, 0.1])
def test_biases_solve_the_least_squares_problem(spark, penalty):
    random = np.random.default_rng(3)
    rows = [(int(u), int(p), float(r)) for u, p, r in zip(
        random.integers(0, 15, 150), random.integers(0, 9, 150), random.integers(1, 6, 150), strict=True)]
    rows += [(99, p, 1.0) for p in range(9)] + [(3, 3, 5.0)] * 4  # a user who rated everything, and repeated ratings
    mean, users, products = fit_biases(spark.createDataFrame(rows, RATING), penalty)
    assert mean == pytest.approx(np.mean([r[2] for r in rows]))
    for biases, key, expected in zip((users, products), ("user_id", "product_id"), solved(rows, penalty), strict=True):
        assert {r[key]: r["bias"] for r in biases.collect()} == pytest.approx(expected, abs=1e-8)
    new = predict_from_biases(spark.createDataFrame([(-1, -1, 2.0)], RATING), mean, users, products)
    assert new.first()["prediction"] == pytest.approx(mean)


def test_equal_ratings_and_bad_penalties(spark):
    rows = spark.createDataFrame([(1, 1, 4.0), (2, 1, 4.0)], RATING)
    mean, users, products = fit_biases(rows)
    assert mean == 4.0 and {r["bias"] for r in users.union(products).collect()} == {0.0}
    with pytest.raises(ValueError, match="positive"):
        fit_biases(rows, 0)


def test_baseline_report_without_ratings(spark, tmp_folder):
    raw = spark.createDataFrame([], ", ".join(["line_id long", *(f"{c} string" for c in REVIEW_CELLS)]))
    assert tuple(jobs.bias_baseline_job(raw, f"{tmp_folder}/out").first()) == (0, 0, None, None, None, None)


def test_column_profile(spark):
    cells = spark.createDataFrame([("b", None), ("a", None), (" \n", None), ("", None), ("b", None), ("a", None)],
                                  "x string, y string")
    rows = column_profile(cells, ["x", "y"]).orderBy("position").collect()
    assert [tuple(r) for r in rows] == [(0, "x", 0, 2, 4, 0, 2, "a", 2), (1, "y", 6, 0, 0, None, None, None, None)]
    empty = column_profile(cells.limit(0), ["x", "y"]).collect()
    assert sorted(tuple(r)[:5] for r in empty) == [(0, "x", 0, 0, 0), (1, "y", 0, 0, 0)]


def test_organisms(spark, tmp_folder):
    # Made-up FASTA headers.
    lines = [">sp|P1|X_Y Kinase OS=Some mouse OX=10", "ACD", "E F", ">sp|P1|X_Y OS=Some mouse", ">none", "AA",
             ">tr|P2| OS= GN=a OS=b", "A"]
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file string, line_no long, line string")
    got = {r["organism"]: tuple(r)[1:] for r in organism_job(df, f"{tmp_folder}/out").collect()}
    assert got == {"Some mouse": (2, 1, 1, 5, 2.5), None: (1, 0, 0, 2, 2.0), "": (1, 1, 0, 1, 1.0)}


def test_steps_of_the_bias_fit_broadcast_nothing(spark, monkeypatch):
    plans = []

    def kept(df, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, **options)

    monkeypatch.setattr(biases, "materialize", kept)
    pairs = materialize(spark.createDataFrame([(1, 1, 1), (1, 2, 3), (2, 2, 1)], "user_id int, product_id int, n long"))
    users = materialize(spark.createDataFrame([(1, 4.0), (2, 1.0)], "user_id int, weight double"))
    products = materialize(spark.createDataFrame([(1, 1.0), (2, 2.0)], "product_id int, direction double"))
    back = biases._through_users(pairs, users, products, "direction")
    assert {r["product_id"]: r["back"] for r in back.collect()} == {1: 7 / 4, 2: 3 * 7 / 4 + 2}
    assert len(plans) == 2 and not any("Broadcast" in p for p in plans)
