"""Nearest entries of sequences under changed, missing and extra residues.

A query may differ from its match by a share of its length. Cut into one piece
more than the edits allowed, it has a piece that the match holds unchanged, at
nearly the same place. So both sides are joined on short seeds that follow from
the characters of a window alone, and only sequences that share one are
compared in full. No match within the share is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import discard, materialize

_SEED_ROWS = "id bigint, size int, edits int, piece int, place int, seed bigint"
#: Seeds that a task hands over at once.
_ROWS_AT_ONCE = 200_000
_TOO_FAR = 2**31 - 2
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def allowed_edits(sequence: Column, percent: int) -> Column:
    """Whole edits within ``percent`` of a sequence's length."""
    return F.floor(F.length(sequence) * percent / 100).cast("int")


def _spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt over a fixed number of tasks: they are few bytes but much work, and would else end up in a few tasks."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _window_seeds(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window, where the stretch with the smallest hash inside it starts, the first of equals, and that hash."""
    stretch = window // 2 + 1
    hashes = np.zeros(len(codes) - stretch + 1, dtype=np.uint64)
    for i in range(stretch):
        hashes = hashes * _FACTOR + codes[i : i + len(hashes)]
    hashes = (hashes ^ hashes >> np.uint64(32)) * _FACTOR
    places = np.lib.stride_tricks.sliding_window_view(hashes, window - stretch + 1).argmin(axis=1)
    places += np.arange(len(places))
    return places, hashes[places].view(np.int64)


def _seeds(table: DataFrame, key: str, window: int, percent: int) -> DataFrame:
    """Seeds of sequences cut into one piece more than ``percent`` of their length allows edits, from windows inside a piece."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, rows = [], 0
            for key_, characters in zip(batch["id"].tolist(), batch["characters"], strict=True):
                codes = np.frombuffer(characters, dtype=">u4").astype(np.uint64)
                size = len(codes)
                if size < window:
                    continue
                edits = size * percent // 100
                places, seeds = _window_seeds(codes, window)
                start = np.arange(len(places))
                piece = start * (edits + 1) // size
                whole = np.flatnonzero(piece == (start + window - 1) * (edits + 1) // size)
                new = np.append(True, (np.diff(places[whole]) != 0) | (np.diff(piece[whole]) != 0))
                kept = whole[new[: len(whole)]]
                parts.append(pd.DataFrame({"id": key_, "size": size, "edits": edits, "piece": piece[kept], "place": places[kept], "seed": seeds[kept]}))
                rows += len(parts[-1])
                if rows > _ROWS_AT_ONCE:
                    yield pd.concat(parts)
                    parts, rows = [], 0
            if parts:
                yield pd.concat(parts)

    rows = _spread(table.select(F.col(key).alias("id"), "sequence"), "id")
    return rows.select("id", F.encode("sequence", "UTF-32").alias("characters")).mapInPandas(work, _SEED_ROWS)


def _candidates(queries: DataFrame, entries: DataFrame, percent: int) -> DataFrame:
    """Pairs ``query``, ``match_line_id`` that share an unchanged piece of the query at nearly the same place.

    Of each piece only the seed that the fewest entries hold is looked up, so
    repetitive stretches do not decide unless a piece has nothing else. A piece
    with a seed that no entry holds is changed in all of them.
    """
    # A query with any edit allowed has no piece shorter than this.
    window = 50 // percent
    held = _seeds(entries, "match_line_id", window, 0).select(F.col("id").alias("match_line_id"), "size", "place", "seed")
    held = materialize(held, name="seeds")
    often = held.groupBy("seed").agg(F.count(F.lit(1)).alias("n"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "seed", "place")).alias("s")
    sought = _seeds(queries, "query", window, percent).join(often, "seed", "left")
    sought = sought.groupBy("id", "size", "edits", "piece").agg(rarest).where("s.n > 0")
    sought = sought.select(F.col("id").alias("query"), F.col("size").alias("query_size"), "edits", "s.seed", F.col("s.place").alias("query_place"))
    near = (F.abs(F.col("size") - F.col("query_size")) <= F.col("edits")) & (F.abs(F.col("place") - F.col("query_place")) <= F.col("edits"))
    pairs = materialize(sought.join(held, "seed").where(near).select("query", "match_line_id").distinct(), name="candidates")
    discard(held)
    return pairs


def closest_entries(queries: DataFrame, entries: DataFrame, percent: int = 3) -> DataFrame:
    """Each query's nearest entry within ``percent`` of the query's length: ``line_id, match_line_id, distance``.

    Both tables hold ``line_id`` and ``sequence``. The distance counts inserted,
    deleted and replaced characters; case matters. Of equally near entries the
    one with the smallest ``line_id`` is the match. Null and empty sequences
    match nothing, and queries without a match give no row. Repeated sequences
    are compared once. ``percent`` runs from 1 to 25.
    """
    if not 1 <= percent <= 25:
        raise ValueError("percent must be from 1 to 25")
    keyed = queries.where(F.length("sequence") > 0).select("line_id", "sequence", F.sha2("sequence", 256).alias("digest"))
    known = entries.where(F.length("sequence") > 0).groupBy("sequence").agg(F.min("line_id").alias("match_line_id"))
    known = materialize(known, name="entries")
    sought = keyed.groupBy("digest", "sequence").agg(F.min("line_id").alias("query")).join(known, "sequence", "left")
    sought = materialize(sought, name="queries")
    equal = sought.where("match_line_id IS NOT NULL").select("digest", "match_line_id", F.lit(0).alias("distance"))
    # Too short for any edit, a query has only equal matches.
    others = sought.where(F.col("match_line_id").isNull() & (allowed_edits(F.col("sequence"), percent) > 0)).drop("match_line_id")
    pairs = _candidates(others, known, percent).join(others.withColumnRenamed("sequence", "sought"), "query").join(known, "match_line_id")
    pairs = _spread(pairs, "query", "match_line_id").withColumn("edits", allowed_edits(F.col("sought"), percent))
    # Too far is -1, here made the largest number. A filter on the distance would compute it twice, and before the pairs are dealt out.
    distance = F.pmod(F.expr("levenshtein(sought, sequence, edits)"), F.lit(_TOO_FAR + 1))
    compared = pairs.select("digest", F.struct(distance.alias("distance"), "match_line_id").alias("m"))
    best = compared.groupBy("digest").agg(F.min("m").alias("m")).where(F.col("m.distance") < _TOO_FAR)
    best = materialize(equal.unionByName(best.select("digest", "m.match_line_id", "m.distance")), name="closest")
    return keyed.select("line_id", "digest").join(best, "digest").select("line_id", "match_line_id", "distance")
