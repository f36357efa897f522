"""How the word use of sources differs within each language.

Terms are counted without a table of words in the tasks: pointers to the word
starts of a shard's text buffer are sorted by the words they point to. Runs of
equal words then give the occurrences and the documents of each term. Spark
adds the runs of all shards up. Shares of the terms are compared between the
sources of a language and with the language as a whole, in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import as_texts, byte_fold, byte_mask, map_slices
from quarry.session import materialize
from quarry.sources.tables import read_table

#: Documents of a language that must hold a term for it to be kept.
MIN_DOCUMENTS = 10
#: Most telling terms listed per source.
TOP_TERMS = 10
#: Shares are whole numbers of this many parts.
PARTS = 1_000_000_000
#: Added to every count, so that no share is zero.
PRIOR = 2

_LETTERS = byte_mask(bytes(b for b in range(128) if not chr(b).isalpha()))
_FOLD = byte_fold()
_STEP = 8  # bytes compared at once


def _next_bytes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The next eight bytes from each pointer as one number in byte order, zero after the word's end."""
    key = np.zeros(len(start), dtype=np.uint64)
    for k in range(_STEP):
        at = start + k
        key = (key << np.uint64(8)) | np.where(at < end, data[np.minimum(at, len(data) - 1)], 0).astype(np.uint64)
    return key


def sort_pointers(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the words at ``start`` to ``end``, and where in that order a new word begins.

    A multikey quicksort with eight bytes as one character: words are sorted by
    their first eight bytes, and only runs that are equal so far and go on are
    sorted by the next eight. Equal words keep their order.
    """
    order = np.argsort(key := _next_bytes(data, start, end), kind="stable")
    key = key[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = key[1:] != key[:-1]
    # Runs of words that go on after the bytes compared so far. All words of such a run do, or end right there.
    depth = _STEP
    at = np.flatnonzero(end[order] - start[order] >= depth)
    run = np.cumsum(new)[at]
    while len(at):
        same = run[1:] == run[:-1]
        several = np.append(same, False) | np.insert(same, 0, False)
        at, run = at[several], run[several]
        word = order[at]
        key = _next_bytes(data, start[word] + depth, end[word])
        inner = np.lexsort((key, run))
        order[at], key = word[inner], key[inner]
        differs = np.ones(len(at), dtype=bool)
        differs[1:] = (run[1:] != run[:-1]) | (key[1:] != key[:-1])
        new[at] |= differs
        depth += _STEP
        longer = end[order[at]] - start[order[at]] >= depth
        at, run = at[longer], np.cumsum(differs)[longer]
    return order, new


def _gather(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The words at the given places as an Arrow string column."""
    length = end - start
    offsets = np.concatenate([[0], np.cumsum(length)])
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], length)
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at])]
    return pa.StringArray.from_buffers(len(length), buffers[1], buffers[2])


def _count_slice(part: pa.RecordBatch) -> dict:
    """Occurrences and documents of each term for each source and language of a slice of texts."""
    lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
    width = max(len(source.dictionary), 1)
    number = lang.indices.to_numpy().astype(np.int64) * width + source.indices.to_numpy()
    by_group = np.argsort(number, kind="stable")
    texts = as_texts(part.column("text").take(pa.array(by_group)))
    data = _FOLD[texts.data]
    words = texts.words(_LETTERS, _FOLD)
    order, new_term = sort_pointers(data, words.start, words.end)
    doc = words.doc[order]
    group = number[by_group][doc]
    new = new_term.copy()
    new[1:] |= group[1:] != group[:-1]
    new_doc = new.copy()
    new_doc[1:] |= doc[1:] != doc[:-1]
    first = np.flatnonzero(new)
    return {
        "lang": lang.dictionary.take(pa.array(group[first] // width)),
        "source": source.dictionary.take(pa.array(group[first] % width)),
        "term": _gather(data, words.start[order[first]], words.end[order[first]]),
        "n": np.diff(np.append(first, len(order))),
        "docs": np.add.reduceat(new_doc.astype(np.int64), first) if len(first) else np.zeros(0, np.int64),
    }


def term_counts(documents: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of every ``term`` per ``lang`` and ``source``."""
    rows = documents.select("lang", "source", "text")
    runs = map_slices(rows, "lang string, source string, term string, n long, docs long", lambda: _count_slice)
    return runs.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """Share of a term, in whole parts of PARTS and one more; exact also where the products exceed 64 bits."""
    part = (F.lit(PARTS).cast("decimal(10,0)") * (count + PRIOR).cast("decimal(19,0)")).cast("decimal(38,0)")
    return 1 + F.call_function("div", part, (total + 2 * terms).cast("decimal(38,0)"))


def divergence(p: Column, q: Column) -> Column:
    """Squared difference of two shares over their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compare_sources(batches):
    """Sum the divergence of every two sources over the terms of a partition, as one row per pair and language."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        shares = batch.column("shares")
        # Each language has its own number of sources, so its rows form a matrix of their own.
        for lang in dict.fromkeys(langs):
            own = shares.filter(pa.array([x == lang for x in langs]))
            matrix = own.flatten().to_numpy().reshape(len(own), -1)
            total = sums.setdefault(lang, np.zeros((matrix.shape[1], matrix.shape[1]), dtype=np.int64))
            for i in range(matrix.shape[1]):
                p, q = matrix[:, i : i + 1], matrix[:, i + 1 :]
                total[i, i + 1 :] += ((p - q) ** 2 // (p + q)).sum(axis=0)
    for lang, total in sums.items():
        total = total + total.T
        for i, row in enumerate(total):
            n = len(row)
            columns = [pa.array([lang] * n), pa.array([i] * n, pa.int32()), pa.array(range(n), pa.int32()), pa.array(row)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "i", "j", "value"])


def audit_sources(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Divergence between the sources of each language, and the terms that each source uses most above average.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z
    lower-cased; those in fewer than ``min_documents`` documents of a language
    are left out. Part ``pair`` compares a source with each other one of its
    language, part ``term`` lists at most ``top_terms`` terms of which the
    source has a greater share than the language. Null texts, languages and
    sources are empty strings. Every row counts as a document of its own, also
    for repeated or null ids. An empty table gives an empty result; a source
    without any kept term still has its pairs. Other columns are not read.
    """
    documents = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = materialize(term_counts(documents), name="terms")
    known = counts.groupBy("lang", "term").agg(F.sum("docs").alias("in_docs"), F.sum("n").alias("in_lang"))
    known = known.where(F.col("in_docs") >= min_documents).drop("in_docs")
    kept = materialize(counts.join(known, ["lang", "term"]), name="kept-terms")

    # One row per source and language, and one per language: sizes that follow the number of sources.
    terms = kept.groupBy("lang").agg(F.countDistinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
    groups = materialize(groups.na.fill(0, ["total", "terms", "lang_total"]), name="groups")

    own = share(F.col("n"), F.col("total"), F.col("terms"))
    average = share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))
    above = kept.join(groups, ["lang", "source"]).withColumns({"p": own, "q": average}).where("p > q")
    telling = above.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))

    # The shares of a term in all sources of its language, in the order of the sources' names.
    sources = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"), F.first("terms").alias("terms"))
    sources = materialize(sources, name="sources")
    held = kept.groupBy("lang", "term").agg(F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("held"))
    shares = F.transform("sources", lambda s: share(F.coalesce(F.col("held")[s["source"]], F.lit(0)), s["total"], F.col("terms")))
    compared = held.join(sources, "lang").select("lang", shares.alias("shares")).mapInArrow(_compare_sources, "lang string, i int, j int, value long")
    compared = compared.groupBy("lang", "i", "j").agg(F.sum("value").alias("value"))
    named = sources.select("lang", F.posexplode("sources").alias("i", "s")).select("lang", "i", F.col("s.source").alias("source"))
    other = named.select("lang", F.col("i").alias("j"), F.col("source").alias("item"))
    pairs = named.join(other, "lang").where("i <> j").join(compared, ["lang", "i", "j"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [df.withColumn("rank", F.row_number().over(order)) for df in (pairs, telling)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Source divergence of the documents table."""
    return audit_sources(read_table(spark, folder, "documents"))
