"""Near copies: documents whose five-word shingles have a Jaccard similarity of at least 0.75.

An exact set-similarity join by partitioning the universe of shingles. For a
band of set sizes, shingles are hashed to segments. Two similar sets differ in
at most H shingles, so all but H segments hold the same shingles in both. Each
set therefore gives one signature per non-empty segment: the hash of its
shingles there.

Which segments are worth probing follows from how often signatures occur. A
signature that no other set has costs nothing and proves a difference. A set
with more than H of them has no partner and is done; that holds for nearly all
documents of a corpus. A set that is so small or unevenly spread that it has
too few segments also gives the signatures of its segments with one shingle
left out, which tolerate a difference each.

The remaining sets are gathered in groups that share signatures, and compared
exactly inside blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import NON_SPACE, Texts, as_texts, byte_fold, map_slices, mix
from quarry.llm.graphs import KeyFilter, components
from quarry.session import discard, materialize
from quarry.sources.tables import read_table

SHINGLE_WORDS = 5
#: Similar sets share at least 75 of 100 shingles of their union.
SHARED, OF = 75, 100
#: Sets compared with each other in one step; larger groups are cut into blocks of this size.
BLOCK_SETS = 1_200

# Largest set size of each band, each at least one and up to 1.6 times the one before.
_BANDS = np.unique(np.ceil(1.6 ** np.arange(1, 60)).astype(np.int64))
_FOLD = byte_fold()


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, sorted by text, and where each text's part begins and ends.

    A text with fewer than five words has one shingle, all its words.
    """
    words = texts.words(NON_SPACE, _FOLD)
    n_words = np.bincount(words.doc, minlength=len(texts))
    first = np.concatenate([[0], np.cumsum(n_words)])
    width = np.minimum(n_words, SHINGLE_WORDS)
    n = np.where(n_words > 0, n_words - width + 1, 0)
    doc = np.repeat(np.arange(len(texts)), n)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n) + first[doc]
    value = np.zeros(len(doc), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = k < width[doc]
        value[inside] = mix(value[inside] * np.uint64(31) + words.hash[at[inside] + k] + np.uint64(k))
    # Texts of a slice are told apart in the upper bits while sorting.
    order = np.lexsort((value, doc)) if len(texts) > 1 else np.argsort(value)
    doc, value = doc[order], value[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
    doc, value = doc[new], value[new]
    return value, np.searchsorted(doc, np.arange(len(texts) + 1))


def set_keys(value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit key per set, equal for equal sets."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(value ^ np.uint64(0xA5A5A5A5)), dtype=np.uint64)])
    size = np.diff(bounds).astype(np.uint64)
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + size * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def segment_count(largest: int) -> int:
    """Segments for sets of up to ``largest`` shingles; short sets get room to spread."""
    return int(largest * 4 if largest <= 64 else np.ceil(largest / 2.5))


def most_differences(size: np.ndarray, largest: int) -> np.ndarray:
    """Shingles in which a set can differ from a similar one of at most ``largest`` shingles."""
    partner = np.minimum(size * OF // SHARED, largest)
    return (size + partner) * (OF - SHARED) // (OF + SHARED)


def _segment_hashes(value, doc, band: int, segments: int):
    """Per text and non-empty segment: their combined number, and the hash of the shingles there."""
    place = doc * segments + (mix(value + np.uint64(band)) % np.uint64(segments)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    place, inner = place[order], mix(value[order] ^ np.uint64(0x5BD1E995))
    start = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    return place[start], np.add.reduceat(inner, start), place, inner, start


def signatures(value: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of all sets: the signature, the set's number, and its tag.

    The tag is ``need * 64 + band``: a set with a similar partner in that band
    shares at least ``need`` signatures with it.
    """
    size = np.diff(bounds)
    found = []
    own_band = np.searchsorted(_BANDS, size)
    for shift in (0, 1):
        bands = own_band + shift
        # In the next band, a set can only be the smaller one of a pair.
        fits = (size > 0) & ((shift == 0) | (size * OF >= SHARED * (_BANDS[np.maximum(bands - 1, 0)] + 1)))
        for band in np.unique(bands[fits]):
            sets = np.flatnonzero(fits & (bands == band))
            largest = int(_BANDS[band])
            segments = segment_count(largest)
            doc = np.repeat(np.arange(len(sets)), size[sets])
            at = np.arange(len(doc)) - np.repeat(np.cumsum(size[sets]) - size[sets], size[sets]) + bounds[sets][doc]
            place, total, each, inner, start = _segment_hashes(value[at], doc, int(band), segments)
            owner = place // segments
            used = np.bincount(owner, minlength=len(sets))
            most = most_differences(size[sets], largest)
            need = np.maximum(used - most, 1)
            salt = mix(((place % segments) * 64 + band).astype(np.uint64))
            found.append((mix(total + salt), sets[owner], need[owner] * 64 + band))
            if (few := used <= most).any():
                # One-deletion neighbours: every segment tolerates one difference.
                part = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(each))))
                part_of = few[each // segments]
                less = mix(total[part] - inner + salt[part])[part_of]
                found.append((less, sets[(each // segments)[part_of]], np.full(len(less), 64 + band)))
                # Sets for which even that can fail meet under one signature of their band.
                rest = np.flatnonzero(2 * used <= most)
                same = np.full(len(rest), mix(np.array([band], dtype=np.uint64))[0], dtype=np.uint64)
                found.append((same, sets[rest], np.full(len(rest), 64 + band)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    sig, owner, tag = (np.concatenate(x) for x in zip(*found, strict=True))
    return sig.view(np.int64), owner, tag


BLOCK_COLUMNS = "bucket int, low binary, high binary, keys binary, tags binary, lengths binary"


def _signature_blocks(buckets: int):
    """Pack the signatures of a slice into one row per bucket.

    Within a bucket, 40 bits tell signatures apart; a chance match only adds a
    comparison. A set's key and tag stand once before all its signatures.
    """

    def work():
        seen = _SeenKeys()

        def step(part):
            value, bounds = shingle_sets(as_texts(part.column("text")))
            keys = set_keys(value, bounds)
            fresh = seen.first(keys)
            sig, owner, tag = signatures(value, bounds)
            sig, owner, tag = (x[fresh[owner]] for x in (sig.view(np.uint64), owner, tag))
            bucket = ((sig >> np.uint64(48)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            sig, owner, tag, bucket = (x[order] for x in (sig, owner, tag, bucket))
            new = np.ones(len(sig), dtype=bool)
            new[1:] = (bucket[1:] != bucket[:-1]) | (owner[1:] != owner[:-1]) | (tag[1:] != tag[:-1])
            new[::255] = True  # so that a length fits a byte
            start = np.flatnonzero(new)
            columns = {
                "low": (sig & np.uint64(0xFFFFFFFF)).astype(np.uint32),
                "high": (sig >> np.uint64(32)).astype(np.uint8),
                "keys": keys[owner[start]],
                "tags": tag[start].astype(np.int32),
                "lengths": np.diff(np.append(start, len(sig))).astype(np.uint8),
            }
            full = np.unique(bucket)
            cuts = {len(sig): np.searchsorted(bucket, [full, full + 1]).T}
            cuts[len(start)] = np.searchsorted(bucket[start], [full, full + 1]).T
            return {"bucket": full} | {
                name: [c[i:j].tobytes() for i, j in cuts[len(c)]] for name, c in columns.items()
            }

        return step

    return work


class _SeenKeys:
    """Tells the first row of each set within a task; equal sets give equal signatures and shingles.

    Beyond a million sets it may tell some again, which only repeats work.
    """

    def __init__(self):
        self._seen: set[int] = set()

    def first(self, keys: np.ndarray) -> np.ndarray:
        fresh = np.zeros(len(keys), dtype=bool)
        fresh[np.unique(keys, return_index=True)[1]] = True
        fresh &= np.array([k not in self._seen for k in keys.tolist()], dtype=bool)
        if len(self._seen) < 1_000_000:
            self._seen.update(keys.tolist())
        return fresh


def _shared_signatures(table: pa.Table) -> pa.Table:
    """Of one bucket, the signatures that at least two different sets have."""
    types = {"low": np.uint32, "high": np.uint8, "keys": np.int64, "tags": np.int32, "lengths": np.uint8}
    low, high, keys, tags, lengths = (
        np.frombuffer(b"".join(table.column(c).to_pylist()), dtype=t) for c, t in types.items()
    )
    bucket = table.column("bucket")[0].as_py()
    sig = ((np.int64(bucket) << 48) | (high.astype(np.int64) << 32)) | low
    key, tag = np.repeat(keys, lengths), np.repeat(tags, lengths)
    order = np.lexsort((key, sig))
    sig, key, tag = sig[order], key[order], tag[order]
    new = np.ones(len(sig), dtype=bool)
    new[1:] = (sig[1:] != sig[:-1]) | (key[1:] != key[:-1])
    sig, key, tag = sig[new], key[new], tag[new]
    twice = np.zeros(len(sig), dtype=bool)
    same = sig[1:] == sig[:-1]
    twice[1:] |= same
    twice[:-1] |= same
    return pa.table({"sig": sig[twice], "key": key[twice], "tag": tag[twice]})


def _possible(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose ``key`` may be in ``keys``, found without a shuffle; most others are gone."""
    wanted = rows.sparkSession.sparkContext.broadcast(KeyFilter(keys.select("key")))

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(wanted.value(batch.column("key").to_numpy())))

    return rows.mapInArrow(keep, rows.schema)


def candidates(documents: DataFrame) -> DataFrame:
    """Rows ``sig``, ``key`` of the sets that may have a similar partner."""
    spark = documents.sparkSession
    buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 << 15)
    blocks = map_slices(documents.select("text"), BLOCK_COLUMNS, _signature_blocks(buckets))
    shared = blocks.groupBy("bucket").applyInArrow(_shared_signatures, "sig long, key long, tag int")
    shared = materialize(shared, name="signatures")
    need = F.floor(F.col("tag") / 64)
    for _ in range(2):
        # Sets that share too few signatures have no partner; without them, others share fewer.
        enough = shared.groupBy("key", "tag").count().where(F.col("count") >= need)
        enough = materialize(enough.select("key", "tag"), name="sets")
        kept = _possible(shared, enough).join(enough, ["key", "tag"])
        often = kept.groupBy("sig").agg(F.count("*").alias("often")).where("often > 1")
        before, shared = shared, materialize(kept.drop("often").join(often, "sig"), name="signatures")
        discard(before, enough)
    # Partners share at least ``need`` signatures, so they also share one when each leaves out its need - 1 most
    # frequent ones. That keeps common passages from tying unrelated groups together.
    own = Window.partitionBy("key", "tag")
    rank = F.row_number().over(own.orderBy("often", "sig"))
    ranked = shared.withColumn("rank", rank).withColumn("size", F.count("*").over(own))
    chosen = materialize(ranked.where(F.col("rank") <= F.col("size") - need + 1).select("sig", "key"), name="signatures")
    discard(shared)
    return chosen


def similar(table: pa.Table) -> pa.Table:
    """Exact links between the sets of a block pair, as edges from each set to the first of its component."""
    keys = table.column("key").to_numpy()
    keys, first = np.unique(keys, return_index=True)
    blobs = table.column("shingles")
    sets = [np.frombuffer(blobs[int(i)].as_py(), dtype=np.uint64) for i in first]
    size = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), size)
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shingles of a single set count in its size only.
    column, owner = column[(shared := often[column] > 1)], owner[shared]
    used, column = np.unique(column, return_inverse=True)
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, len(used), 4096):
        part = (column >= start) & (column < start + 4096)
        held = np.zeros((len(sets), 4096), dtype=np.float32)
        held[owner[part], column[part] - start] = 1
        common += held @ held.T
    both = common.astype(np.int64)
    linked = OF * both >= SHARED * (size[:, None] + size[None, :] - both)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        lower = np.where(linked, label[None, :], len(sets)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    return pa.table({"a": keys, "b": keys[label]})


def near_copies(documents: DataFrame) -> DataFrame:
    """Size of each document's shingle set, and the smallest document id reachable by links.

    Documents with equal sets are linked, sets with a Jaccard similarity of at
    least 0.75 too, whatever their number; links chain. A document without
    words, or with a null text, has no shingles and links with nothing. Every
    row gives one row. A null id links like any other but is never the
    component's id unless all its ids are null. An empty table gives an empty
    result. Only ``doc_id`` and ``text`` are read.
    """
    spark = documents.sparkSession
    shared = candidates(documents)
    groups = components(
        shared.join(shared.groupBy("sig").agg(F.min("key").alias("b")), "sig").select(F.col("key").alias("a"), "b")
    )
    groups = materialize(groups.withColumnRenamed("node", "key").withColumnRenamed("component", "group"), name="groups")
    wanted = spark.sparkContext.broadcast(KeyFilter(groups.select("key")))

    def work():
        seen = _SeenKeys()

        def step(part):
            value, bounds = shingle_sets(as_texts(part.column("text")))
            keys = set_keys(value, bounds)
            hit = wanted.value(keys) & (np.diff(bounds) > 0) & seen.first(keys)
            cuts = zip(bounds, bounds[1:], hit, strict=False)
            return {
                "doc_id": part.column("doc_id"),
                "n_shingles": np.diff(bounds),
                "key": keys,
                "shingles": [value[a:b].tobytes() if h else None for a, b, h in cuts],
            }

        return step

    sets = materialize(
        map_slices(documents.select("doc_id", "text"), "doc_id long, n_shingles long, key long, shingles binary", work),
        name="sets",
    )
    # A group of more than BLOCK_SETS sets is cut into blocks, and each pair of blocks is compared on its own.
    blocks = groups.join(
        groups.groupBy("group").agg(F.ceil(F.count("*") / F.lit(BLOCK_SETS // 2)).alias("blocks")), "group"
    ).withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 1, F.lit(0)))).alias("other")
    placed = blocks.select("key", "group", "block", "blocks", other).where("blocks = 1 or block <> other")
    pairs = placed.select(
        "key", "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    held = pairs.join(sets.where("shingles is not null").select("key", "shingles"), "key")
    edges = held.groupBy("group", "low", "high").applyInArrow(similar, "a long, b long").where("a <> b")
    linked = components(edges)
    narrow = sets.select("doc_id", "n_shingles", "key")
    joined = narrow.join(linked, narrow["key"] == linked["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "key").alias("component")
    )
    first = joined.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    with_words = joined.where("n_shingles > 0").join(materialize(first, name="first"), "component")
    return with_words.select("doc_id", "n_shingles", "component_id").unionByName(
        joined.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    )


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy components of the documents table."""
    return near_copies(read_table(spark, folder, "documents"))
