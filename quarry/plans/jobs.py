"""Whole jobs: read inputs, run operators, write report tables and quarantines.

Each job takes its input DataFrame(s) and an output folder, writes Parquet
(or text) under it and returns the written report read back, so the caller
sees exactly what was stored and the plan behind it is cut.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import first_tab_field, strip_one_cr
from quarry.operators import evaluation, recommend, reviews, sequences, splits, words
from quarry.operators.biases import fit_biases, predict_from_biases
from quarry.operators.closest import closest_entries
from quarry.operators.recommend import AlsSettings
from quarry.session import materialize
from quarry.sources import sinks
from quarry.sources.sequences import sequence_records

log = logging.getLogger(__name__)


def _write(df: DataFrame, path: str) -> DataFrame:
    sinks.write_table(df, path)
    return df.sparkSession.read.parquet(path)


# --- word counts -------------------------------------------------------------------


def word_count_job(lines: DataFrame, out: str, tokenizer: str, layout: str, tsv_first_field: bool = False) -> DataFrame:
    """Count tokens of every line and write them as text part files in ``layout``.

    Returns the counts ``(word, count)``, also kept as Parquet in
    ``out/counts`` so the text layout is rendered from a written table.
    ``tsv_first_field`` keeps only the text before a line's first tab (an
    empty field yields no tokens).
    """
    text = strip_one_cr("line") if tokenizer != "whitespace" else F.col("line")
    if tsv_first_field:
        text = first_tab_field(strip_one_cr("line"))
    counts = _write(words.word_counts(lines.select(text.alias("line")), tokenizer), f"{out}/counts")
    sinks.write_counts(counts, f"{out}/{layout}", layout)
    return counts


def word_counts_in_layouts(counts: DataFrame, out: str) -> DataFrame:
    """Write counts in all three layouts, each in its own folder; return ``(layout, line)`` read back.

    The counts are computed once and kept as Parquet in ``out/counts``.
    """
    spark = counts.sparkSession
    counts = _write(counts, f"{out}/counts")
    parts = []
    for layout in sinks.COUNT_LAYOUTS:
        sinks.write_counts(counts, f"{out}/{layout}", layout)
        parts.append(spark.read.option("lineSep", "\n").text(f"{out}/{layout}").select(
            F.lit(layout).alias("layout"), F.col("value").alias("line")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# --- rating means ------------------------------------------------------------------


def product_means_job(raw: DataFrame, out: str) -> DataFrame:
    """Per-product counts, means and two-decimal text, plus the mean of product means.

    Rows that fail to parse are written to ``out/quarantine`` and counted nowhere.
    """
    reviews.rating_failures(raw).write.parquet(f"{out}/quarantine")
    ratings = reviews.rating_triples(raw)
    per_product = _write(reviews.product_report(ratings), f"{out}/products")
    overall = reviews.mean_of_means(per_product).first()
    report = per_product.withColumn("mean_of_means", F.lit(overall["mean_of_means"]).cast("double"))
    return _write(
        report.select("product_id", "review_count", "mean_rating", "mean_text", "mean_of_means"), f"{out}/report"
    )


def global_mean_job(raw: DataFrame, out: str) -> DataFrame:
    """Mean of all valid scores (other cells do not matter), with its two-decimal text."""
    from quarry.functions import checks
    from quarry.functions.numbers import exact_sum, half_up_2dp

    ok = checks.score_ok(F.col("score"))
    raw.where(~ok).select("line_id", F.lit("score").alias("reason")).write.parquet(f"{out}/quarantine")
    scores = raw.where(ok).select(checks.parsed_score(F.col("score")).alias("rating"))
    report = scores.agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("rating").alias("mean_rating"),
        half_up_2dp(exact_sum(F.col("rating")), F.count(F.lit(1))).alias("mean_text"),
    )
    return _write(report, f"{out}/report")


# --- recommender -------------------------------------------------------------------


def _labelled(raw: DataFrame, out: str, split_fn) -> DataFrame:
    reviews.rating_failures(raw).write.parquet(f"{out}/quarantine")
    labelled = split_fn(splits.number_ratings(reviews.rating_triples(raw)))
    return labelled.persist(StorageLevel.MEMORY_AND_DISK)


def holdout_job(raw: DataFrame, out: str, in_sample: bool = False,
                settings: AlsSettings = AlsSettings(), validation_from: int = 6,
                blocks: int = recommend.DEFAULT_BLOCKS) -> DataFrame:
    """Fit one ALS model and compare it with the mean baseline on validation.

    By default the model is fitted on train and scores validation. With
    ``in_sample`` it is fitted on validation and scores those same rows.
    """
    spark = raw.sparkSession
    labelled = _labelled(raw, out, lambda df: splits.holdout(df, validation_from))
    train = labelled.where(F.col("split") == "train")
    validation = labelled.where(F.col("split") == "validation")
    model = recommend.fit_als(validation if in_sample else train, settings, blocks=blocks)
    model.write().save(f"{out}/model")
    sizes = {r["split"]: r["row_count"] for r in splits.split_sizes(labelled).collect()}
    scored = recommend.predict(model, validation)
    errs = evaluation.prediction_errors(scored).first()
    base = validation.agg(F.stddev_pop("rating").alias("b")).first()["b"]
    report = spark.createDataFrame(
        [(sizes.get("train", 0), sizes.get("validation", 0), errs["n_scored"], errs["mae"], errs["rmse"], base)],
        "n_train bigint, n_validation bigint, n_scored bigint, mae double, rmse double, baseline_rmse double",
    ).withColumn("improvement_pct", evaluation.improvement_pct(F.col("rmse"), F.col("baseline_rmse")))
    labelled.unpersist()
    return _write(report, f"{out}/report")


def bias_baseline_job(raw: DataFrame, out: str, penalty: float = 10.0) -> DataFrame:
    """Predict validation ratings from the mean and one bias per user and product; compare with the plain mean.

    The biases are kept in ``out/user_biases`` and ``out/product_biases``. The
    errors are null without train or without validation ratings.
    """
    labelled = materialize(_labelled(raw, out, splits.holdout), name="ratings")
    mean, users, products = fit_biases(labelled.where(F.col("split") == "train"), penalty)
    users, products = _write(users, f"{out}/user_biases"), _write(products, f"{out}/product_biases")
    validation = labelled.where(F.col("split") == "validation")
    error = F.col("prediction") - F.col("rating")
    errors = predict_from_biases(validation, mean, users, products).agg(
        F.count(F.lit(1)).alias("n_validation"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.when(F.lit(mean is not None), F.stddev_pop("rating")).alias("baseline_rmse"),
    )
    n_train = labelled.where(F.col("split") == "train").count()
    return _write(errors.select(
        F.lit(n_train).cast("bigint").alias("n_train"), "n_validation", "mae", "rmse", "baseline_rmse",
        evaluation.improvement_pct(F.col("rmse"), F.col("baseline_rmse")).alias("improvement_pct"),
    ), f"{out}/report")


def tuned_job(raw: DataFrame, out: str, candidates=None, blocks: int = recommend.DEFAULT_BLOCKS) -> DataFrame:
    """Choose the best of the ALS grid on validation, then report it on test.

    The winning model is kept from the search, not refitted. The validation
    metrics of all candidates go to ``out/candidates``.
    """
    spark = raw.sparkSession
    labelled = _labelled(raw, out, splits.three_way)
    train = labelled.where(F.col("split") == "train")
    validation = labelled.where(F.col("split") == "validation")
    grid = candidates or recommend.grid()
    metrics, best, index = recommend.grid_search(train, validation, grid, blocks=blocks)
    metrics.write.parquet(f"{out}/candidates")
    chosen = grid[index]
    test = labelled.where(F.col("split") == "test")
    errs = evaluation.prediction_errors(recommend.predict(best, test)).first()
    base = evaluation.baseline_rmse(labelled).first()["baseline_rmse"]
    report = spark.createDataFrame(
        [(chosen.rank, float(chosen.reg_param), chosen.max_iter, errs["n_scored"], errs["mae"], errs["rmse"], base)],
        "rank int, reg_param double, max_iter int, n_scored bigint, mae double, rmse double, baseline_rmse double",
    ).withColumn("improvement_pct", evaluation.improvement_pct(F.col("rmse"), F.col("baseline_rmse")))
    labelled.unpersist()
    return _write(report, f"{out}/report")


def recommendation_report_job(raw: DataFrame, out: str, k: int = 10, blocks: int = recommend.DEFAULT_BLOCKS) -> DataFrame:
    """How many products that users rate later their recommendations hold, against lists of the most rated products."""
    labelled = materialize(_labelled(raw, out, splits.holdout), name="ratings")
    train = labelled.where(F.col("split") == "train")
    model = recommend.fit_als(train, blocks=blocks)
    model.write().save(f"{out}/model")
    lists = recommend.top_products_per_user(model, train, k)
    return _write(recommend.recommendation_hits(labelled, lists, k), f"{out}/report")


def new_user_recommendations_job(raw: DataFrame, out: str, k: int = 10, blocks: int = recommend.DEFAULT_BLOCKS) -> DataFrame:
    """Fit on the train ratings, then recommend to users who only rated later, without another fit."""
    labelled = materialize(_labelled(raw, out, splits.holdout), name="ratings")
    train = labelled.where(F.col("split") == "train")
    model = recommend.fit_als(train, blocks=blocks)
    model.write().save(f"{out}/model")
    later = labelled.where(F.col("split") == "validation").join(train.select("user_id").distinct(), "user_id", "left_anti")
    return _write(recommend.recommend_to_new_users(model, later, k), f"{out}/recommendations")


def dump_recommendations_job(lines: DataFrame, layout, out: str, k: int = 10,
                             blocks: int = recommend.DEFAULT_BLOCKS) -> DataFrame:
    """From raw dump lines to each user's k best unrated products, named by their original codes.

    ``out/etl`` holds the parsed reviews, the id dictionaries and the lines
    without a colon, ``out/model`` the fitted model.
    """
    from quarry.plans.review_etl import review_etl_job

    spark = lines.sparkSession
    reviews_ = review_etl_job(lines, layout, f"{out}/etl")
    rated = reviews_.select("user_id", "product_id", "rating").dropna().where(F.col("rating").between(1, 5))
    rated = _write(rated, f"{out}/ratings")
    model = recommend.fit_als(rated, blocks=blocks)
    model.write().save(f"{out}/model")
    lists = recommend.top_products_per_user(model, rated, k)
    for kind in ("user", "product"):
        codes = spark.read.parquet(f"{out}/etl/{kind}s").select(F.col("id").alias(f"{kind}_id"), F.col("value").alias(f"{kind}_code"))
        lists = lists.join(codes, f"{kind}_id")
    return _write(lists.select("user_code", "rank", "product_code", "score"), f"{out}/recommendations")


# --- parsing jobs with quarantines ----------------------------------------------------


def rating_triples_job(raw: DataFrame, out: str) -> DataFrame:
    """Ratings of flat reviews; rows that do not parse go to ``out/quarantine`` with a reason."""
    reviews.rating_failures(raw).write.parquet(f"{out}/quarantine")
    return _write(reviews.rating_triples(raw), f"{out}/ratings")


def review_quarantine_job(raw: DataFrame, out: str) -> DataFrame:
    """Write every failing flat review row with its first failed check; return that table."""
    return _write(reviews.review_quarantine(raw), f"{out}/quarantine")


def column_profile_job(raw: DataFrame, out: str) -> DataFrame:
    """Write what each column of the flat reviews holds and lacks; return that table."""
    return _write(reviews.column_profile(raw), f"{out}/profile")


def review_blocks_job(lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Dump lines to records; lines without a colon go to ``out/quarantine``.

    Returns ``(records, quarantine)`` as written.
    """
    from quarry.sources import dump

    labelled = dump.dump_lines_with_records(lines).persist(StorageLevel.MEMORY_AND_DISK)
    bad = _write(dump.dump_bad_lines(labelled), f"{out}/quarantine")
    records = _write(dump.review_records(labelled), f"{out}/records")
    labelled.unpersist()
    return records, bad


def sequence_records_job(lines: DataFrame, out: str) -> DataFrame:
    """Flattened sequence lines to records; lines without ``Ä`` go to ``out/quarantine``."""
    records, bad = sequence_records(lines)
    bad.write.parquet(f"{out}/quarantine")
    return _write(records, f"{out}/records")


# --- sequences ---------------------------------------------------------------------


def _sequences_with_quarantine(lines: DataFrame, out: str, need_accession: bool) -> DataFrame:
    records, bad = sequence_records(lines)
    if need_accession:
        keyed = sequences.with_accessions(records)
        bad = bad.unionByName(keyed.where(F.col("accession").isNull()).select("line_id", F.lit("no_accession").alias("reason")))
        records = keyed.where(F.col("accession").isNotNull()).drop("accession")
    bad.write.parquet(f"{out}/quarantine")
    return records


def sequence_stats_job(lines: DataFrame, out: str) -> DataFrame:
    """Residue composition, rarest first, with two-decimal shares."""
    records = _sequences_with_quarantine(lines, out, need_accession=False)
    freqs = sequences.residue_frequencies(sequences.residue_counts(records))
    return _write(sequences.stats_report(freqs), f"{out}/report")


def longest_repeat_job(lines: DataFrame, out: str, k: int = 6) -> DataFrame:
    """The k proteins with the longest single-residue runs."""
    records = _sequences_with_quarantine(lines, out, need_accession=True)
    return _write(sequences.top_by(sequences.longest_runs(records), "longest_run", k), f"{out}/report")


def closest_sequences_job(queries: DataFrame, lines: DataFrame, out: str, percent: int = 3) -> DataFrame:
    """Each query's nearest sequence within ``percent`` of its length; both inputs are flattened sequence lines."""
    (sought, bad), records = sequence_records(queries), _sequences_with_quarantine(lines, out, need_accession=False)
    bad.write.parquet(f"{out}/query-quarantine")
    return _write(closest_entries(sought, records, percent), f"{out}/closest")


SEQUENCE_METHODS = {"stats": sequence_stats_job, "repeats": longest_repeat_job}


def run_sequence_method(spark: SparkSession, method: str, lines: DataFrame, out: str) -> DataFrame:
    """Dispatch a sequence report by name; an unknown name warns and runs ``repeats``."""
    job = SEQUENCE_METHODS.get(method)
    if job is None:
        log.warning("no sequence report is called %r; writing the longest repeats instead", method)
        job = longest_repeat_job
    return job(lines, out)
