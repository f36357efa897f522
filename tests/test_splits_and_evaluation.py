"""Row ids, splits, the stand-in predictor and error metrics."""

from pyspark.sql import functions as F

from quarry.operators import evaluation, splits


def numbered(spark, n=40):
    return spark.createDataFrame([(i,) for i in range(n)], "row_id bigint")


def sizes(df):
    return {r["split"]: r["row_count"] for r in splits.split_sizes(df).collect()}


def test_split_sizes_for_forty_ids(spark):
    df = numbered(spark)
    assert sizes(splits.three_way(df)) == {"train": 16, "validation": 8, "test": 12}
    assert sizes(splits.three_way_legacy(df)) == {"train": 16, "validation": 32, "test": 12}
    assert sizes(splits.holdout(df, 6)) == {"train": 24, "validation": 16}
    assert sizes(splits.holdout(df, 7)) == {"train": 24, "validation": 12}
    legacy_val = {r["row_id"] for r in splits.three_way_legacy(df).where(F.col("split") == "validation").collect()}
    assert set(range(40)) - legacy_val == {12, 13, 20, 21, 22, 23, 30, 31}


def test_row_ids_are_dense_and_partition_free(spark):
    # Sparse, shuffled line ids spread over many partitions.
    ids = [i * 7 + (i % 3) for i in range(3000)]
    df = spark.createDataFrame([(x,) for x in reversed(ids)], "line_id bigint").repartition(13)
    for block_rows in (16, 1000, None):
        got = {r["line_id"]: r["row_id"] for r in splits.number_ratings(df, block_rows).collect()}
        assert got == {x: i for i, x in enumerate(sorted(ids))}


PRED_SCHEMA = "user_id int, product_id int, rating double, prediction double"


def test_errors_default_and_legacy(spark):
    # One repeated pair and one unseen pair (the unseen pair has no prediction row).
    scored = spark.createDataFrame([(0, 0, 5.0, 4.0), (0, 0, 3.0, 4.0), (1, 0, 2.0, 2.5)], PRED_SCHEMA)
    e = evaluation.prediction_errors(scored).first()
    assert e["n_scored"] == 3 and abs(e["mae"] - 0.833333333) < 1e-6 and abs(e["rmse"] - 0.866025404) < 1e-6
    legacy = evaluation.legacy_errors(scored, 4).first()
    assert legacy["n_joined"] == 5 and abs(legacy["mae"] - 1.125) < 1e-9 and abs(legacy["rmse"] - 1.030776406) < 1e-6
    assert evaluation.legacy_pair_join(scored.withColumn("line_id", F.lit(0))).count() == 5


LABELLED = "line_id bigint, user_id int, product_id int, rating double, split string"


def test_counted_errors_equal_those_of_single_rows(spark):
    rows = [(i, i % 3, i % 4, 1.0 + i * i % 5, ("train", "validation", "test")[i % 3]) for i in range(60)]
    rows += [(100, 1, 9, 5.0, "validation")]  # a product without training ratings
    df = spark.createDataFrame(rows, LABELLED)
    counted = evaluation.stand_in_errors(df, "validation").first()
    single = evaluation.prediction_errors(evaluation.stand_in_predictions(df, "validation")).first()
    assert counted["n_scored"] == single["n_scored"] == 20
    assert abs(counted["mae"] - single["mae"]) < 1e-12 and abs(counted["rmse"] - single["rmse"]) < 1e-12
    assert tuple(evaluation.stand_in_errors(df.where("false")).first()) == (0, None, None)


def test_hot_product_is_split_in_the_join_with_the_means(spark):
    # A third product's rows make one partition far larger than the others.
    df = spark.range(60_000).selectExpr(
        "id as line_id", "cast(id as int) as user_id", "cast(if(id % 10 < 8, 0, id % 997) as int) as product_id",
        "cast(id % 5 + 1 as double) as rating", "if(id % 50 = 1, 'train', 'validation') as split",
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        scored = evaluation.stand_in_predictions(df.repartition(8), "validation")
        scored.collect()
        assert "skew=true" in scored._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_baseline_and_improvement(spark):
    rows = [(0, "train", 5.0), (1, "validation", 3.0), (2, "test", 2.0), (3, "test", 4.0)]
    df = spark.createDataFrame(rows, "row_id bigint, split string, rating double")
    b = evaluation.baseline_rmse(df).first()
    assert b["mean_rating"] == 4.0 and b["n_test"] == 2 and abs(b["baseline_rmse"] - (2.0 ** 0.5)) < 1e-12
    pct = spark.range(1).select(evaluation.improvement_pct(F.lit(0.866025), F.lit(1.118034)).alias("p")).first()["p"]
    assert abs(pct - 22.54) < 0.01
    zero = spark.range(1).select(evaluation.improvement_pct(F.lit(1.0), F.lit(0.0)).alias("p")).first()["p"]
    assert zero is None


def test_best_candidate_skips_nan_and_prefers_earlier(spark):
    m = spark.createDataFrame(
        [(0, 0.0, 10, 1.0, float("nan")), (1, 0.25, 10, 1.0, 0.5), (2, 0.5, 10, 1.0, 0.5), (3, 0.75, 10, 1.0, None)],
        "candidate int, weight double, n_scored bigint, mae double, rmse double",
    )
    assert evaluation.best_candidate(m).first()["candidate"] == 1
