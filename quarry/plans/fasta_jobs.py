"""FASTA jobs: flatten entries to delimited lines, and composition straight from FASTA."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.sequences import accession, organism
from quarry.operators import sequences
from quarry.sources import fasta


def flatten_job(lines: DataFrame, out: str) -> DataFrame:
    """Write one ``header Ä sequence`` line per entry, in entry order within each file.

    Entries that already hold ``Ä`` go to ``out/rejected``. Returns
    ``(file, entry_no, line)``.
    """
    flat, rejected = fasta.flatten_entries(fasta.fasta_entries(lines))
    flat.write.parquet(f"{out}/entries")
    rejected.write.parquet(f"{out}/rejected")
    result = flat.sparkSession.read.parquet(f"{out}/entries")
    result.repartition("file").sortWithinPartitions("file", "entry_no").select(
        F.col("line").alias("value")
    ).write.option("lineSep", "\n").text(f"{out}/text")
    return result


def composition_job(lines: DataFrame, out: str) -> DataFrame:
    """Residue counts and shares over all FASTA entries; written as a table."""
    entries = fasta.fasta_entries(lines)
    counts = sequences.residue_counts(entries)
    freqs = sequences.residue_frequencies(counts).select("residue", "count", "frequency")
    freqs.write.parquet(f"{out}/composition")
    return lines.sparkSession.read.parquet(f"{out}/composition")


def organism_job(lines: DataFrame, out: str) -> DataFrame:
    """Entries, distinct accessions and residues of each organism; written as a table.

    Headers that name no organism are counted together under null. Entries
    are counted per accession first, so a very common organism is no hot key.
    """
    named = fasta.fasta_entry_sizes(lines).select(
        organism(F.col("header")).alias("organism"), accession(F.col("header")).alias("accession"), "residues"
    )
    per_accession = named.groupBy("organism", "accession").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(F.col("residues") == 0).alias("empty_entries"),
        F.sum("residues").alias("residues"),
    )
    report = per_accession.groupBy("organism").agg(
        F.sum("entries").alias("entries"), F.count("accession").alias("accessions"),
        F.sum("empty_entries").alias("empty_entries"), F.sum("residues").alias("residues"),
    )
    report.withColumn("mean_length", F.col("residues") / F.col("entries")).write.parquet(f"{out}/organisms")
    return lines.sparkSession.read.parquet(f"{out}/organisms")
