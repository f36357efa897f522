"""Sampling documents so that sources, languages and topics get wanted shares of the tokens.

The tokens of every combination of source, language and topic are scaled until
all three sets of totals match (iterative proportional fitting), never beyond
the tokens there are. A document's chance to be taken is the share of its
combination that is wanted. All of it is native Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import unit_hash
from quarry.session import materialize
from quarry.sources.tables import read_table

#: A text belongs to the first topic with a mark that it contains; others are general.
TOPICS = (
    ("legal", ("License", "Copyright", "copyright")),
    ("contact", ("@",)),
    ("technical", ("http", ' = "', "();")),
    ("tabular", (" | ",)),
)
# Unicode white space, and the letters of scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer,
# Japanese and Chinese.
_SPACE = r"\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200b\u2028\u2029\u202f\u205f\u3000"
_UNSPACED = (
    r"\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u2e80-\u2fdf\u3005-\u3007\u3021-\u312f\u31a0-\u31ff"
    r"\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\x{20000}-\x{3ffff}"
)
#: A word between white space, or one character, with its marks, of a script without spaces.
TOKEN = rf"[^{_SPACE}{_UNSPACED}]++|[{_UNSPACED}]\p{{M}}*+"
DIMENSIONS = ("source", "lang", "topic")
#: Wanted shares follow the present ones raised to this power: below 1, rare values gain.
FLATTEN = {"source": 0.7, "lang": 0.7, "topic": 1.0}
#: Tokens to take, as a share of all.
BUDGET = 0.6
ROUNDS = 12


def topic_of(text: Column) -> Column:
    """Topic of a text by the marks in TOPICS."""
    found = F.lit("general")
    for name, marks in reversed(TOPICS):
        hit = text.contains(marks[0])
        for m in marks[1:]:
            hit = hit | text.contains(m)
        found = F.when(hit, name).otherwise(found)
    return found


def token_count(text: Column) -> Column:
    """Tokens of a text: words between white space, and single characters in scripts without spaces."""
    return F.regexp_count(text, F.lit(TOKEN)).cast("long")


def rake(cells: DataFrame, budget: float = BUDGET, flatten: dict[str, float] = FLATTEN, rounds: int = ROUNDS) -> DataFrame:
    """Add ``wanted`` tokens to cells of ``source``, ``lang``, ``topic`` and ``tokens``.

    Totals per value of each dimension approach their target; a cell's
    ``wanted`` never exceeds its tokens.
    """
    everything = F.lit(cells.agg(F.sum("tokens")).first()[0] or 0) * budget
    for d in DIMENSIONS:
        totals = cells.groupBy(d).agg((F.sum("tokens") ** flatten[d]).alias("share"))
        total = totals.agg(F.sum("share")).first()[0] or 1.0
        cells = cells.join(totals.select(d, (F.col("share") / total * everything).alias(f"{d}_target")), d)
    cells = materialize(cells.withColumn("wanted", F.col("tokens") * budget), name="cells")
    for done in range(1, rounds + 1):
        for d in DIMENSIONS:
            now = F.sum("wanted").over(Window.partitionBy(d))
            scaled = F.when(now > 0, F.col("wanted") * F.col(f"{d}_target") / now).otherwise(0.0)
            cells = cells.withColumn("wanted", F.least(scaled, F.col("tokens").cast("double")))
        if done % 3 == 0:
            cells = materialize(cells, name="cells")
    return cells.select(*DIMENSIONS, "tokens", "wanted")


def mix_sources(
    documents: DataFrame, budget: float = BUDGET, seed: str = "mix", carried: Sequence[str] = ()
) -> DataFrame:
    """Every document's chance to be taken, and whether it is.

    The choice depends on ``doc_id`` and ``seed`` only, so repeated rows share
    it. A null source or language counts as a value of its own, shown as
    ``(none)``. Null texts and those without words have no tokens and are not taken. An empty
    table gives an empty result. Only ``doc_id``, ``text``, ``source`` and
    ``lang`` are read. The columns named in ``carried`` are given back too, so
    that rows can be chosen without a join.
    """
    none = F.lit("(none)")
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id",
        F.coalesce("source", none).alias("source"),
        F.coalesce("lang", none).alias("lang"),
        topic_of(text).alias("topic"),
        token_count(text).alias("n_tokens"),
        *([text.rlike(TOKEN).alias("has_tokens"), *carried] if carried else []),
    )
    if not carried:
        # Carried columns are read again instead of being written once more.
        rows = materialize(rows, name="tokens").withColumn("has_tokens", F.col("n_tokens") > 0)
    cells = rows.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens"))
    cells = materialize(rake(materialize(cells.where("tokens > 0"), name="cells"), budget), name="cells")
    chance = cells.select(*DIMENSIONS, (F.col("wanted") / F.col("tokens")).alias("probability"))
    probability = F.when(F.col("has_tokens"), F.coalesce("probability", F.lit(0.0))).otherwise(0.0)
    return (
        rows.join(chance, list(DIMENSIONS), "left")
        .select("doc_id", *DIMENSIONS, "n_tokens", probability.alias("probability"), *carried)
        .withColumn("selected", unit_hash("doc_id", salt=seed) < F.col("probability"))
    )


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probabilities and choices for the documents table."""
    return mix_sources(read_table(spark, folder, "documents"))
