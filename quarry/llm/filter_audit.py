"""How text filters overlap, and what their order changes.

Each filter has a table of the rows that fail it. A filter removes a row at its
place in an order if no earlier filter has, so removals are the filter's
failures without those of the filters before it (a left-anti join), and
redundant failures those that are also among them (a left-semi join). What
happens at a place depends only on which filters came before, not on their
order: five filters have 16 such sets each, from which all 120 orders follow.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import materialize, scratch_path
from quarry.sources.tables import read_table

FILTERS = "ABCDE"
MIN_WORDS = 50
#: Lowest accepted share of distinct words, and highest accepted share of capitals, in percent.
MIN_DISTINCT, MAX_CAPITALS = 65, 5
SYMBOLS = r"[#$%&*|]"

FIGURES = ("removed", "redundant", "good_lost", "toxic_lost")


def text_failures() -> dict[str, Column]:
    """Failure conditions that look at ``text`` alone, by filter."""
    words = F.filter(F.split("text", r"[ \t\n\x0B\f\r]+"), lambda w: w != "")
    n_words = F.size(words)
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    return {
        "A": n_words < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT * n_words,
        "C": 100 * capitals > MAX_CAPITALS * F.length("text"),
        "D": F.col("text").rlike(SYMBOLS),
    }


def failing_rows(documents: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows by part, and the failing ones of each filter as ``filter``, ``row``, ``part``, ``good``, ``toxic``.

    The failing rows are stored as one table per filter.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    checked = texts.select(
        "doc_id", "part", F.monotonically_increasing_id().alias("row"), F.sha2("text", 256).alias("digest"),
        *(c.alias(f) for f, c in text_failures().items()),
    )
    checked = materialize(checked, name="checked")
    # A copy is any row but the first of its text, so no row has to meet the others with its text.
    firsts = checked.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    copies = checked.where("doc_id is not null").join(firsts, ["doc_id", "digest"], "left_anti")
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    target = scratch_path(spark, "failing")
    for f in FILTERS:
        failing = copies if f == "E" else checked.where(F.col(f))
        failing = failing.select("row", "doc_id", "part").join(marks, "doc_id", "left").drop("doc_id")
        failing.na.fill(0, ["good", "toxic"]).write.parquet(f"{target}/filter={f}")
    return checked.select("part"), spark.read.option("basePath", target).parquet(target)


def earlier_sets() -> Column:
    """For the row's ``filter``, every set of other filters that may come before it, as sorted strings."""
    orders = [*map("".join, permutations(FILTERS))]
    sets = {f: sorted({"".join(sorted(o[: o.index(f)])) for o in orders}) for f in FILTERS}
    return F.coalesce(*(F.when(F.col("filter") == f, F.array(*map(F.lit, sets[f]))) for f in FILTERS))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each place of every order of the filters, per source.

    A: fewer than MIN_WORDS words. B: too few distinct words. C: too many
    capitals. D: holds a symbol of SYMBOLS. E: has the text of a row with a
    smaller ``doc_id``. One row per source (a null source is an empty string),
    order and step, with counts of rows: ``kept`` after the step, ``removed``
    by it, ``redundant`` failures that an earlier filter removed,
    ``unique_fails`` that no other filter finds, ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, the filter's removals
    summed over all orders. A null text is empty. Rows with a null id are never
    copies, and rows with the same id and text are copies of the same rows.
    An empty table gives an empty result. Further columns are not read.
    """
    spark = documents.sparkSession
    rows, failing = failing_rows(documents, labels)
    totals = rows.groupBy("part").agg(F.count("*").alias("total"))

    # Both sides are spread by row before a failure is repeated for each set of earlier filters.
    failing = failing.repartition("row")
    steps = failing.withColumn("before", F.explode(earlier_sets()))
    earlier = failing.select(F.col("row").alias("other_row"), F.col("filter").alias("other"))
    caught = (F.col("row") == F.col("other_row")) & F.col("before").contains(F.col("other"))
    keys = ["part", "filter", "before"]
    removed = steps.join(earlier, caught, "left_anti").groupBy(keys).agg(
        F.count("*").alias("removed"), F.sum("good").alias("good_lost"), F.sum("toxic").alias("toxic_lost")
    )
    redundant = steps.join(earlier, caught, "left_semi").groupBy(keys).agg(F.count("*").alias("redundant"))
    figures = materialize(removed.join(redundant, keys, "full"), name="figures")

    every = totals.withColumn("filter", F.explode(F.array(*map(F.lit, FILTERS)))).withColumn("before", F.explode(earlier_sets()))
    filled = every.join(figures, keys, "left").na.fill(0, ["removed", "redundant", "good_lost", "toxic_lost"])
    n_before, n_others = F.length("before"), len(FILTERS) - 1
    own = Window.partitionBy("part", "filter")
    filled = filled.withColumns({
        "shapley": F.sum(F.col("removed") * F.factorial(n_before) * F.factorial(n_others - n_before)).over(own),
        "unique_fails": F.max(F.when(n_before == n_others, F.col("removed"))).over(own),
    })
    places = [("".join(o), i + 1, f, "".join(sorted(o[:i]))) for o in permutations(FILTERS) for i, f in enumerate(o)]
    places = spark.createDataFrame(places, "filter_order string, step int, filter string, before string")
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return filled.join(F.broadcast(places), ["filter", "before"]).select(
        "part", "filter_order", "step",
        (F.col("total") - F.sum("removed").over(so_far)).alias("kept"),
        "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley",
    )


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Filter audit of the documents table with its labels."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
