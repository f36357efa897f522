"""Column expressions over protein sequences and their headers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separator of flattened sequence records: U+00C4 (A with diaeresis).
SEQUENCE_SEPARATOR = "Ä"

# One run: a character followed by repeats of itself ((?s) lets '.' match any char).
_RUN = r"(?s)(.)\1*"


def motif_pattern(motif: Sequence[str]) -> str:
    """Regular expression of a motif: for each position the allowed characters, or after ``^`` the excluded ones."""
    return "".join(f"[{'^' * p.startswith('^')}{''.join(map(_escape, p.removeprefix('^')))}]" for p in motif)


def _escape(character: str) -> str:
    return character if character.isalnum() else "\\" + character


def accession(header: Column) -> Column:
    """Second ``|``-separated field of a header; null when the header has no ``|``."""
    return F.when(F.instr(header, "|") > 0, F.split_part(header, F.lit("|"), F.lit(2)))


def organism(header: Column) -> Column:
    """What follows a header's first `` OS=``, up to the next field such as `` OX=``; null without it."""
    return F.when(header.contains(" OS="), F.regexp_extract(header, r"(?s) OS=(.*?)(?= [A-Z]{2}=|\z)", 1))


def runs(sequence: Column) -> Column:
    """Array of maximal runs of one repeated character, in order."""
    return F.regexp_extract_all(sequence, F.lit(_RUN), F.lit(0))


def longest_run(sequence: Column) -> Column:
    """Length of the longest run of one character; 0 for an empty sequence."""
    return F.coalesce(F.array_max(F.transform(runs(sequence), lambda r: F.length(r))), F.lit(0))


def legacy_run(sequence: Column) -> Column:
    """Longest run as a counter that restarts at 0 computes it: runs after the first count one short."""
    counted = F.transform(
        runs(sequence), lambda r, i: F.length(r) - F.when(i == 0, 0).otherwise(1)
    )
    return F.coalesce(F.array_max(counted), F.lit(0))


def residues(sequence: Column) -> Column:
    """Array of the single characters of a sequence (empty for an empty sequence)."""
    return F.when(sequence == "", F.array().cast("array<string>")).otherwise(F.split(sequence, "", -1))
