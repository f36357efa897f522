"""Operators over protein sequences: composition, runs and rankings.

Input frames carry ``line_id``, ``header`` and ``sequence``. Composition
explodes residues and aggregates them map-side, so the shuffle carries one
row per (task, residue) rather than one per residue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import half_up_2dp
from quarry.functions.sequences import accession, legacy_run, longest_run, motif_pattern, residues
from quarry.session import materialize


def with_accessions(sequences: DataFrame) -> DataFrame:
    """Add ``accession``: the second ``|`` field of the header, or null."""
    return sequences.withColumn("accession", accession(F.col("header")))


#: The site where N-glycosylation can attach a sugar.
GLYCOSYLATION_SITE = ("N", "^P", "ST", "^P")


def motif_matches(sequences: DataFrame, motif: Sequence[str] = GLYCOSYLATION_SITE) -> DataFrame:
    """Every place where ``motif`` occurs, overlapping ones included: ``line_id, accession, position, matched``.

    See :func:`motif_pattern` for motifs. Sequences are cut before each match,
    so the lengths of the pieces add up to the positions. Only matches are
    shuffled, never sequences.
    """
    pattern = motif_pattern(motif)
    matched = F.regexp_extract_all("sequence", F.lit(f"(?=({pattern}))"), F.lit(1))
    # A match at the very start cuts off no piece.
    pieces = F.transform(F.split("sequence", f"(?!^)(?={pattern})"), F.length)
    before = F.when(F.col("sequence").rlike(f"^{pattern}"), F.concat(F.array(F.lit(0)), pieces)).otherwise(pieces)
    found = with_accessions(sequences).where(F.size(matched) > 0).select(
        "line_id", "accession", F.posexplode(F.arrays_zip(before.alias("before"), matched.alias("matched"))).alias("nth", "m")
    )
    so_far = Window.partitionBy("line_id").orderBy("nth")
    return found.where(F.col("m.matched").isNotNull()).select(
        "line_id", "accession", F.sum("m.before").over(so_far).cast("int").alias("position"), F.col("m.matched").alias("matched")
    )


def residue_positions(sequences: DataFrame) -> DataFrame:
    """One row per residue: ``line_id, position, residue``."""
    return sequences.select(
        "line_id", F.posexplode(residues(F.col("sequence"))).alias("position", "residue")
    ).withColumn("position", F.col("position").cast("int"))


def residue_counts(sequences: DataFrame) -> DataFrame:
    """``(residue, count)`` over all sequences; case-sensitive, no alphabet check."""
    return (
        sequences.select(F.explode(residues(F.col("sequence"))).alias("residue"))
        .groupBy("residue")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def residue_frequencies(counts: DataFrame) -> DataFrame:
    """Add ``total`` and ``frequency`` to residue counts.

    The counts table has one row per distinct character, so the total is a
    window over a table bounded by the alphabet, not by the data.
    """
    total = F.sum("count").over(Window.partitionBy())
    return counts.withColumn("total", total.cast("bigint")).withColumn(
        "frequency", F.col("count") / F.col("total")
    )


def ranked_composition(freqs: DataFrame) -> DataFrame:
    """Both orders of the composition: by residue, and by ascending frequency then residue."""
    by_residue = freqs.select(
        F.lit("residue").alias("order_by"),
        F.row_number().over(Window.orderBy("residue")).alias("rank"),
        "residue",
        "frequency",
    )
    by_frequency = freqs.select(
        F.lit("frequency").alias("order_by"),
        F.row_number().over(Window.orderBy("frequency", "residue")).alias("rank"),
        "residue",
        "frequency",
    )
    return by_residue.unionByName(by_frequency)


def stats_report(freqs: DataFrame) -> DataFrame:
    """Composition report, rarest first: ``rank, residue, count, frequency, frequency_text``."""
    return freqs.select(
        F.row_number().over(Window.orderBy("frequency", "residue")).alias("rank"),
        "residue",
        "count",
        "frequency",
        half_up_2dp(F.col("count"), F.col("total")).alias("frequency_text"),
    )


def longest_runs(sequences: DataFrame) -> DataFrame:
    """``line_id, accession, longest_run`` (0 for an empty sequence)."""
    return sequences.select(
        "line_id", accession(F.col("header")).alias("accession"), longest_run(F.col("sequence")).alias("longest_run")
    )


def legacy_runs(sequences: DataFrame) -> DataFrame:
    """``line_id, accession, legacy_run``: runs after the first counted one short."""
    return sequences.select(
        "line_id", accession(F.col("header")).alias("accession"), legacy_run(F.col("sequence")).alias("legacy_run")
    )


def top_by(runs: DataFrame, value: str, k: int = 6) -> DataFrame:
    """The k rows with a non-null accession and the largest ``value``.

    Ties go to the smaller accession, then the smaller line id. The sort and
    limit plan as a single top-k (TakeOrderedAndProject), never a full sort.
    """
    order = [F.col(value).desc(), F.col("accession").asc(), F.col("line_id").asc()]
    top = runs.where(F.col("accession").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "line_id", "accession", value
    )


def per_sequence_composition(sequences: DataFrame) -> DataFrame:
    """Per sequence and character: ``line_id, residue, count, frequency``."""
    exploded = sequences.select(
        "line_id", F.length("sequence").alias("_len"), F.explode(residues(F.col("sequence"))).alias("residue")
    )
    return (
        exploded.groupBy("line_id", "residue", "_len")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("line_id", "residue", "count", (F.col("count") / F.col("_len")).alias("frequency"))
    )


def duplicate_accessions(sequences: DataFrame) -> DataFrame:
    """Accessions on two or more lines: line count, distinct sequences, line ids.

    Accessions are counted first, a narrow shuffle of the accession alone.
    Only rows with a repeated one are then grouped with their full sequences.
    """
    keyed = with_accessions(sequences).where(F.col("accession").isNotNull())
    repeated = materialize(
        keyed.groupBy("accession").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("accession"),
        name="repeated-accessions",
    )
    rows = keyed.join(repeated, "accession", "left_semi")
    return (
        rows.groupBy("accession")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.countDistinct("sequence").alias("distinct_sequences"),
            F.array_sort(F.collect_list("line_id")).alias("line_ids"),
        )
        .where(F.col("line_count") >= 2)
    )


def length_summary(sequences: DataFrame) -> DataFrame:
    """Count, empty count, total residues, min, max and mean length."""
    n = F.length("sequence").cast("bigint")
    return sequences.agg(
        F.count(F.lit(1)).alias("sequences"),
        F.count(F.when(n == 0, 1)).alias("empty_sequences"),
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("total_residues"),
        F.min(n).alias("min_length"),
        F.max(n).alias("max_length"),
        (F.sum(n) / F.count(F.lit(1))).alias("mean_length"),
    )


def length_quantiles(sequences: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate length quantiles from a mergeable quantile sketch (rank error 1 / accuracy)."""
    n = F.length("sequence").cast("bigint")
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    sketch = sequences.agg(F.percentile_approx(n, qs, accuracy).alias("_v"))
    return sketch.select(F.arrays_zip(qs.alias("quantile"), F.col("_v").alias("length")).alias("_z")).select(
        F.explode("_z").alias("_p")
    ).select(F.col("_p.quantile").alias("quantile"), F.col("_p.length").cast("bigint").alias("length"))


def residue_kmer_counts(sequences: DataFrame, k: int = 3) -> DataFrame:
    """Counts of all stretches of ``k`` consecutive residues over all sequences (case kept).

    ``MKKC`` with ``k = 2`` contributes ``MK``, ``KK`` and ``KC``; shorter
    sequences contribute nothing. Each sequence is split into residues once, so
    the work grows in proportion to its length.
    """
    single = residues(F.col("sequence"))
    starts = F.when(F.size("_r") >= k, F.sequence(F.lit(1), F.size("_r") - (k - 1)))
    kmers = F.transform(starts, lambda i: F.array_join(F.slice("_r", i, k), ""))
    return (
        sequences.select(single.alias("_r"))
        .select(F.explode(kmers).alias("kmer"))
        .groupBy("kmer")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def residue_pair_counts(sequences: DataFrame) -> DataFrame:
    """Counts of overlapping adjacent residue pairs over all sequences (case kept)."""
    return residue_kmer_counts(sequences, 2).withColumnRenamed("kmer", "pair")


def tryptic_peptides(sequences: DataFrame) -> DataFrame:
    """Index of the pieces that trypsin cuts sequences into: ``peptide, count, sequence_count, first_line_id``.

    Trypsin cuts after every ``K`` and ``R`` that no ``P`` follows. A peptide with
    a ``sequence_count`` of 1 identifies its protein. Each sequence adds a row
    per piece and one per distinct piece, so one aggregation gives both counts.
    """
    pieces = F.filter(F.split("sequence", r"(?<=[KR])(?!P|\z)"), lambda p: p != "")

    def marked(peptides: Column, new: int) -> Column:
        return F.transform(peptides, lambda p: F.struct(p.alias("peptide"), F.lit(new).alias("new")))

    rows = sequences.select("line_id", F.explode(F.concat(marked(pieces, 0), marked(F.array_distinct(pieces), 1))).alias("p"))
    return rows.groupBy("p.peptide").agg(
        F.sum(1 - F.col("p.new")).alias("count"), F.sum("p.new").alias("sequence_count"), F.min("line_id").alias("first_line_id")
    )
