"""Operators over flat reviews: validation, ratings and per-product statistics.

Input frames carry the ten raw cells of :data:`REVIEW_CELLS` (strings, as
read from the file) and a unique ``line_id`` in file order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import checks
from quarry.functions.checks import REVIEW_CELLS
from quarry.functions.numbers import exact_sum, half_up_2dp, trim_space
from quarry.functions.text import tokens
from quarry.operators.ordering import Running, running_totals
from quarry.session import materialize

SECONDS_PER_DAY = 86_400


# --- validation ----------------------------------------------------------------


def review_quarantine(reviews: DataFrame) -> DataFrame:
    """``(line_id, reason)`` for each row failing a check, with the first reason.

    Checks, in order: ``short`` (a null cell), ``product`` and ``user`` (1 to
    10 digits fitting an int), ``score`` (digits with optional fraction, 1 to
    5), ``time`` (digits), ``delimiter`` (U+000E, CR or LF inside a cell).
    """
    return reviews.select("line_id", checks.first_failure().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def rating_triples(reviews: DataFrame) -> DataFrame:
    """``(line_id, user_id, product_id, rating)`` for rows whose product, user and score parse."""
    ok = checks.id_ok(F.col("product")) & checks.id_ok(F.col("user")) & checks.score_ok(F.col("score"))
    return reviews.where(ok).select(
        "line_id",
        checks.parsed_id(F.col("user")).alias("user_id"),
        checks.parsed_id(F.col("product")).alias("product_id"),
        checks.parsed_score(F.col("score")).alias("rating"),
    )


def rating_failures(reviews: DataFrame) -> DataFrame:
    """``(line_id, reason)`` for rows left out of :func:`rating_triples`."""
    reason = (
        F.when(~checks.id_ok(F.col("product")), "product")
        .when(~checks.id_ok(F.col("user")), "user")
        .when(~checks.score_ok(F.col("score")), "score")
    )
    return reviews.select("line_id", reason.alias("reason")).where(F.col("reason").isNotNull())


# --- rating statistics -------------------------------------------------------------


def mean_by(ratings: DataFrame, key: str, value: str = "rating", count_name: str = "review_count",
            mean_name: str = "mean_rating") -> DataFrame:
    """``(key, count, mean)``; partial aggregates are combined before the shuffle."""
    return ratings.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name), F.avg(value).alias(mean_name)
    )


def product_means(ratings: DataFrame) -> DataFrame:
    """Number of ratings and mean rating per product."""
    return mean_by(ratings, "product_id")


def mean_of_means(product_stats: DataFrame) -> DataFrame:
    """Unweighted mean of per-product means: ``(product_count, mean_of_means)``."""
    return product_stats.agg(
        F.count(F.lit(1)).alias("product_count"), F.avg("mean_rating").alias("mean_of_means")
    )


def global_mean(ratings: DataFrame) -> DataFrame:
    """``(review_count, mean_rating)`` over all ratings."""
    return ratings.agg(F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("mean_rating"))


def formatted_product_means(ratings: DataFrame) -> DataFrame:
    """``(product_id, mean_text)``: the exact mean, half up to two decimals."""
    return ratings.groupBy("product_id").agg(
        half_up_2dp(exact_sum(F.col("rating")), F.count(F.lit(1))).alias("mean_text")
    )


def product_report(ratings: DataFrame) -> DataFrame:
    """Per product: ``review_count, mean_rating, mean_text`` in one aggregation."""
    return ratings.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("rating").alias("mean_rating"),
        half_up_2dp(exact_sum(F.col("rating")), F.count(F.lit(1))).alias("mean_text"),
    )


def user_means(ratings: DataFrame) -> DataFrame:
    """Per user: ratings, distinct products rated and mean rating."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.countDistinct("product_id").alias("product_count"),
        F.avg("rating").alias("mean_rating"),
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Count of ratings per product and rating value."""
    return ratings.groupBy("product_id", "rating").agg(F.count(F.lit(1)).alias("rating_count"))


def repeated_pairs(ratings: DataFrame) -> DataFrame:
    """(user, product) pairs rated twice or more, with how their ratings differ."""
    return (
        ratings.groupBy("user_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("rating_count"),
            F.countDistinct("rating").alias("distinct_ratings"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            F.min("line_id").alias("first_line_id"),
        )
        .where(F.col("rating_count") >= 2)
    )


def approx_distinct_users(ratings: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Per product: exact rating count and a HyperLogLog estimate of distinct users.

    A sketch starts as a short list and grows up to 2^``log_buckets`` bytes, so
    products with few ratings stay small. The standard error is below 1%.
    """
    return ratings.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_buckets)).alias("approx_users"),
    )


def approx_median_rating(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per product: rating count and a quantile-sketch median (rank error below 1 / accuracy)."""
    return ratings.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"),
    )


# --- other fields --------------------------------------------------------------------

_VOTES = r"^([0-9]+)/([0-9]+)$"


def _votes() -> tuple[Column, Column]:
    """Helpful and total votes of ``helpful/total`` cells; null for other cells and beyond 64 bits."""
    h = trim_space(F.col("helpfulness"))
    return tuple(F.regexp_extract(h, _VOTES, group).try_cast("bigint") for group in (1, 2))


def _day() -> Column:
    """Days from 1970 to the review time; null for times beyond any calendar date."""
    return F.floor(checks.parsed_time(F.col("time")) / SECONDS_PER_DAY).try_cast("int")


def out_of_range(reviews: DataFrame, cell: str) -> DataFrame:
    """``(line_id, reason)`` for well-formed cells with numbers too large to be counted.

    ``cell`` is ``time`` (beyond 64 bits), ``date`` (a time beyond any calendar
    date) or ``helpfulness`` (votes beyond 64 bits).
    """
    helpful, total = _votes()
    too_large = {
        "time": checks.time_ok(F.col("time")) & checks.parsed_time(F.col("time")).isNull(),
        "date": checks.time_ok(F.col("time")) & _day().isNull(),
        "helpfulness": trim_space(F.col("helpfulness")).rlike(_VOTES) & (helpful.isNull() | total.isNull()),
    }
    return reviews.where(too_large[cell]).select("line_id", F.lit(cell).alias("reason"))


def helpfulness_by_product(reviews: DataFrame) -> DataFrame:
    """Per product: helpful and total votes from ``helpful/total`` cells, and their ratio."""
    helpful, total = _votes()
    rows = reviews.where(checks.id_ok(F.col("product")) & (helpful <= total)).select(
        checks.parsed_id(F.col("product")).alias("product_id"), helpful.alias("helpful"), total.alias("total")
    )
    return (
        rows.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.count(F.when(F.col("total") > 0, 1)).alias("voted_count"),
            F.sum("helpful").alias("helpful_votes"),
            F.sum("total").alias("total_votes"),
        )
        .withColumn("helpful_share", F.try_divide(F.col("helpful_votes"), F.col("total_votes")).cast("double"))
    )


def duplicate_groups(reviews: DataFrame, cells=REVIEW_CELLS) -> DataFrame:
    """Groups of rows equal in every cell (null equal to null): first line id, copies, line ids.

    A 64-bit fingerprint of the cells is counted first (a narrow shuffle of
    fingerprints only). Rows carrying a repeated one are then compared cell by
    cell, so a hash collision never merges different rows. Adaptive execution
    broadcasts the repeated fingerprints if they turn out small.
    """
    marked = [F.coalesce(F.concat(F.lit("v"), F.col(c)), F.lit("n")) for c in cells]
    fp = reviews.select("line_id", *cells, F.xxhash64(*marked).alias("_fp"))
    repeated = materialize(
        fp.groupBy("_fp").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_fp"),
        name="repeated-fingerprints",
    )
    rows = fp.join(repeated, "_fp", "left_semi")
    groups = rows.groupBy("_fp", *[F.col(c) for c in cells]).agg(
        F.min("line_id").alias("first_line_id"),
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list("line_id")).alias("line_ids"),
    )
    return groups.where(F.col("copies") >= 2).select("first_line_id", "copies", "line_ids")


def monthly_counts(reviews: DataFrame) -> DataFrame:
    """Per UTC calendar month of valid review times: reviews, ratings and mean rating.

    Times too large for any calendar date are left out; :func:`out_of_range` lists them.
    """
    is_rating = checks.id_ok(F.col("product")) & checks.id_ok(F.col("user")) & checks.score_ok(F.col("score"))
    day = _day()
    rows = reviews.where(checks.time_ok(F.col("time")) & day.isNotNull()).select(
        F.date_format(F.date_from_unix_date(day), "yyyy-MM").alias("month"),
        F.when(is_rating, checks.parsed_score(F.col("score"))).alias("rating"),
    )
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count("rating").alias("rating_count"),
        F.avg("rating").alias("mean_rating"),
    )


#: The last day with a four-digit year, in days from 1970.
_LAST_DAY = 2_932_896


def busiest_windows(reviews: DataFrame, days: int = 7) -> DataFrame:
    """Each product's ``days`` consecutive UTC days with the most ratings, the earliest of equals.

    ``burst_count`` and ``burst_mean_rating`` describe that window,
    ``review_count`` and ``mean_rating`` all the product's dated ratings.
    Ratings are added up per product and day first, so what is windowed is
    bounded by the calendar, however many ratings a product has.
    """
    dated = reviews.where(checks.time_ok(F.col("time")) & (_day() <= _LAST_DAY))
    cells = [checks.parsed_id(F.col("product")).alias("product_id"), _day().alias("day"), checks.parsed_score(F.col("score")).alias("rating")]
    is_rating = checks.id_ok(F.col("product")) & checks.id_ok(F.col("user")) & checks.score_ok(F.col("score"))
    per_day = dated.where(is_rating).select(*cells).groupBy("product_id", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    ahead = Window.partitionBy("product_id").orderBy("day").rangeBetween(0, days - 1)
    window = F.struct((-F.sum("n").over(ahead)).alias("fewer"), "day", F.sum("total").over(ahead).alias("total"))
    best = per_day.withColumn("window", window).groupBy("product_id").agg(
        F.min("window").alias("w"), F.sum("n").alias("review_count"), F.sum("total").alias("total")
    )
    return best.select(
        "product_id", F.date_from_unix_date("w.day").alias("first_day"), (-F.col("w.fewer")).alias("burst_count"),
        (F.col("w.total") / -F.col("w.fewer")).alias("burst_mean_rating"), "review_count", (F.col("total") / F.col("review_count")).alias("mean_rating"),
    )


def late_rows(reviews: DataFrame, lateness_seconds: int = 30 * SECONDS_PER_DAY) -> DataFrame:
    """Rows whose time is more than ``lateness_seconds`` behind the latest earlier time.

    The "latest earlier time" is a running maximum in ``line_id`` order,
    computed block-wise (:func:`running_totals`), never in a single task.
    """
    timed = reviews.where(checks.time_ok(F.col("time"))).select(
        "line_id", checks.parsed_time(F.col("time")).alias("time")
    ).where(F.col("time").isNotNull())
    scanned = running_totals(timed, "line_id", [Running("max_earlier_time", F.col("time"), "max", inclusive=False)])
    return scanned.where(F.col("max_earlier_time") - F.col("time") > lateness_seconds).select(
        "line_id",
        "time",
        "max_earlier_time",
        ((F.col("max_earlier_time") - F.col("time")) / F.lit(float(SECONDS_PER_DAY))).alias("lag_days"),
    )


def top_words_per_key(words: DataFrame, key: str, k: int = 10, salt_buckets: int = 16) -> DataFrame:
    """The k most frequent words per key: ``(key, rank, word, count)``.

    Ties go to the smaller word in binary order. A hot key is handled in two
    steps: top k inside (key, hash(word) % salt_buckets), then top k of those
    candidates, so no task ranks more than a slice of one key's vocabulary.
    """
    counts = words.groupBy(key, "word").agg(F.count(F.lit(1)).alias("count"))
    salted = counts.withColumn("_salt", F.pmod(F.xxhash64("word"), F.lit(salt_buckets)))
    order = [F.col("count").desc(), F.col("word").asc()]
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(key, "_salt").orderBy(*order)))
    kept = first.where(F.col("_r") <= k).drop("_r", "_salt")
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(key, "rank", "word", "count")


def product_words(reviews: DataFrame, tokenizer: str = "whitespace") -> DataFrame:
    """``(product_id, word)`` for the review texts of rows with a valid product."""
    return reviews.where(checks.id_ok(F.col("product"))).select(
        checks.parsed_id(F.col("product")).alias("product_id"),
        F.explode(tokens(F.col("text"), tokenizer)).alias("word"),
    )


def yearly_trend(reviews: DataFrame) -> DataFrame:
    """Per product and UTC calendar year of the review time: ratings and mean rating.

    Rows count when they are ratings (product, user and score parse) and
    their time is digits. Shows products whose ratings drift over the years.
    Times too large for any calendar date are left out; :func:`out_of_range` lists them.
    """
    is_rating = checks.id_ok(F.col("product")) & checks.id_ok(F.col("user")) & checks.score_ok(F.col("score"))
    day = _day()
    rows = reviews.where(is_rating & checks.time_ok(F.col("time")) & day.isNotNull()).select(
        checks.parsed_id(F.col("product")).alias("product_id"),
        F.year(F.date_from_unix_date(day)).alias("year"),
        checks.parsed_score(F.col("score")).alias("rating"),
    )
    return rows.groupBy("product_id", "year").agg(
        F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("mean_rating")
    )


def user_bias(ratings: DataFrame) -> DataFrame:
    """Per user: ratings and the mean of (rating - that product's mean rating).

    A user-bias baseline is what a factor model has to beat. Product means,
    one row per product, are written first: adaptive execution splits a hot
    product's rows only in a join with a table, not with an aggregation.
    """
    means = materialize(ratings.groupBy("product_id").agg(F.avg("rating").alias("_pm")), name="product-means")
    return (
        ratings.join(means, "product_id")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("rating_count"), F.avg(F.col("rating") - F.col("_pm")).alias("mean_bias"))
    )


def helpfulness_weighted_means(reviews: DataFrame) -> DataFrame:
    """Per product: plain mean rating and mean weighted by helpful votes.

    Uses ratings whose helpfulness cell is ``helpful/total`` with helpful not
    above total. The weighted mean is null when no rating has a helpful vote.
    """
    helpful, total = _votes()
    is_rating = checks.id_ok(F.col("product")) & checks.id_ok(F.col("user")) & checks.score_ok(F.col("score"))
    rows = reviews.where(is_rating & (helpful <= total)).select(
        checks.parsed_id(F.col("product")).alias("product_id"),
        checks.parsed_score(F.col("score")).alias("rating"),
        helpful.alias("helpful"),
    )
    return rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.avg("rating").alias("mean_rating"),
        F.try_divide(F.sum(F.col("rating") * F.col("helpful")), F.sum("helpful").cast("double")).alias("weighted_mean_rating"),
    )


def length_by_rating(reviews: DataFrame) -> DataFrame:
    """Per rating value: ratings, mean and largest number of words in the review text.

    Words are white-space tokens; a null text has no words.
    """
    is_rating = checks.id_ok(F.col("product")) & checks.id_ok(F.col("user")) & checks.score_ok(F.col("score"))
    rows = reviews.where(is_rating).select(
        checks.parsed_score(F.col("score")).alias("rating"),
        F.coalesce(F.size(tokens(F.col("text"), "whitespace")), F.lit(0)).cast("bigint").alias("_words"),
    )
    return rows.groupBy("rating").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("_words").alias("mean_words"),
        F.max("_words").alias("max_words"),
    )


def column_profile(raw: DataFrame, names: Sequence[str] = REVIEW_CELLS) -> DataFrame:
    """One row per column: missing and blank cells, distinct values, lengths and the most frequent value.

    Equal cells are counted first, in one shuffle for all columns. Of equally
    frequent values the first in byte order is named. A column without values
    has 0 distinct ones and no lengths; so have all columns of an empty table.
    """
    cells = F.posexplode(F.array(*[F.col(c).cast("string") for c in names])).alias("position", "value")
    counts = raw.select(cells).groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    given, size = F.col("value").isNotNull(), F.length("value").cast("bigint")
    top = F.min(F.when(given, F.struct((-F.col("n")).alias("n"), "value")))
    found = counts.groupBy("position").agg(
        F.sum(F.when(given, 0).otherwise(F.col("n"))).alias("nulls"),
        F.sum(F.when(F.col("value").rlike(r"\A[ \t\n\r]*\z"), F.col("n")).otherwise(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.min(size).alias("min_length"),
        F.max(size).alias("max_length"),
        top.alias("_top"),
    )
    columns = raw.sparkSession.createDataFrame(list(enumerate(names)), "position int, column_name string")
    zeros = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("nulls", "blanks", "distinct_values")]
    return columns.join(found, "position", "left").select(
        "position", "column_name", *zeros, "min_length", "max_length",
        F.col("_top.value").alias("top_value"), (-F.col("_top.n")).alias("top_count"),
    )
