"""Benchmark items inside documents, also with other numbers, names or units.

Texts are reduced to templates: numbers, names and units become typed
placeholders, one for each value however many words it has. Windows of template words are hashed and joined with those of
the benchmark. Matches that lie at one distance from an item's start are taken
together, and also those at neighbouring distances, as a word put in or left
out moves all that follows; they count if they cover enough of the item and every value of the
item in the matched windows is replaced by one value throughout. Items that
are too short for a window, or hold too many values, are looked for as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import LETTERS_DIGITS, Texts, as_texts, byte_fold, map_slices, mix, run_hasher
from quarry.llm.graphs import KeyFilter
from quarry.session import materialize
from quarry.sources.tables import read_table

#: Template words in a window, and how many of them must not be placeholders.
WINDOW, LITERAL_WORDS = 8, 5
#: Share of an item's windows that a document must hold.
COVERAGE = 0.5
#: Words by which parts of an item may have moved against each other.
MOVED = 4

UNITS = (
    "mm cm m km in ft yd mi g kg mg lb oz l ml s ms min h mph kph pm am "
    "metre metres meter meters kilometre kilometres kilometer kilometers mile miles foot feet inch inches "
    "gram grams kilogram kilograms pound pounds litre litres liter liters second seconds minute minutes "
    "hour hours day days week weeks month months year years dollar dollars euro euros cent cents percent degrees"
).split()

_FOLD = byte_fold()
_NUMBER, _NAME, _UNIT, _PLACE = (mix(np.array([7 + i], dtype=np.uint64))[0] for i in range(4))


def _after(mark: np.ndarray) -> np.ndarray:
    """Whether the word before has the mark."""
    return np.append(False, mark[:-1])[: len(mark)]


def _unit_hashes() -> np.ndarray:
    text = " ".join(UNITS).encode()
    return np.sort(Texts(np.frombuffer(text, np.uint8), np.array([0, len(text)])).words(LETTERS_DIGITS, _FOLD).hash)


def template_windows(texts: Texts) -> dict[str, np.ndarray | list]:
    """Usable windows of every text: its number, first word and hash; and all words and template words."""
    words = texts.words(LETTERS_DIGITS, _FOLD)
    data = np.concatenate([np.full(2, 10, dtype=np.uint8), texts.data])
    letter, before, earlier = data[words.start + 2], data[words.start + 1], data[words.start]
    number = (letter >= 48) & (letter <= 57)
    # A capital inside a sentence; after a full stop or line break it says nothing.
    first = np.append(True, words.doc[1:] != words.doc[:-1]) if len(words.doc) else np.zeros(0, dtype=bool)
    capital = (letter >= 65) & (letter <= 90)
    name = capital & (before == 32) & ~np.isin(earlier, list(b".!?:\n\r\t ")) & ~first
    unit = np.isin(words.hash, _unit_hashes())
    # "1,200.5" is one value, and so is "Anna Smith", also at the start of a sentence.
    last = data[np.append(0, words.end[:-1])[: len(first)] + 1]
    close = ~first & (words.start - np.append(0, words.end[:-1])[: len(first)] == 1)
    follows = close & number & _after(number) & (last >= 48) & (last <= 57) & np.isin(before, list(b".,"))
    follows |= close & capital & _after(capital & ~unit) & ~unit & np.isin(before, list(b" -'"))
    begin = np.flatnonzero(~follows)
    within = (np.arange(len(first)) - np.repeat(begin, np.diff(np.append(begin, len(first))))).astype(np.uint64)
    value = np.add.reduceat(mix(words.hash + within * _PLACE), begin) if len(begin) else words.hash
    doc, number, unit = words.doc[begin], number[begin], unit[begin]
    name = np.logical_or.reduceat(name, begin) if len(begin) else name
    slot = number | name | unit
    template = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], value)
    n = max(len(template) - WINDOW + 1, 0)
    window = np.zeros(n, dtype=np.uint64)
    for k in range(WINDOW):
        window = mix(window * np.uint64(31) + template[k : k + n])
    slots = np.concatenate([[0], np.cumsum(slot)])
    whole = doc[:n] == doc[WINDOW - 1 :][:n]
    whole &= slots[WINDOW:][:n] - slots[:n] <= WINDOW - LITERAL_WORDS
    begins = np.searchsorted(doc, np.arange(len(texts)))
    at = np.flatnonzero(whole)
    return {
        "doc": doc[at],
        "position": at - begins[doc[at]],
        "window": window[at].view(np.int64),
        "at": at,
        "slot": slot,
        "value": value.view(np.int64),
        "template": template,
        "template_doc": doc,
        "word": words.hash,
        "word_doc": words.doc,
    }


def whole_items(rows: DataFrame) -> DataFrame:
    """Items without a usable window, as one hash of all their words and one of their whole template.

    Rows as those of :func:`windows_table`, with ``first``, the hash of the
    first word alone, and ``length`` in words, or ``template_length``. A
    template needs LITERAL_WORDS words that are no placeholders: fewer would
    match texts that have nothing to do with the item.
    """

    def work():
        def step(part):
            texts = as_texts(part.column("text"))
            found = template_windows(texts)
            ids, out = part.column("id").to_pylist(), []
            for kind in ("word", "template"):
                hashed = run_hasher(found[kind])
                bounds = np.searchsorted(found[f"{kind}_doc"], np.arange(len(texts) + 1))
                for i in np.setdiff1d(np.arange(len(texts)), found["doc"]):
                    a, n = bounds[i], int(bounds[i + 1] - bounds[i])
                    slot = found["slot"][a : a + n] if kind == "template" else np.zeros(n, dtype=bool)
                    if n and (kind == "word" or (slot.any() and n - slot.sum() >= LITERAL_WORDS)):
                        at = np.array([a])
                        lengths = (n, None) if kind == "word" else (None, n)
                        slots = found["value"][a : a + n][slot] if kind == "template" else []
                        out.append((ids[i], 0, hashed(at, n)[0], slots, hashed(at, 1)[0], *lengths))
            names = ["id", "position", "window", "slots", "first", "length", "template_length"]
            return dict(zip(names, map(list, zip(*out, strict=True)) if out else [[]] * len(names), strict=True))

        return step

    schema = "id long, position int, window long, slots array<long>, first long, length int, template_length int"
    return map_slices(rows, schema, work)


def runs_in_texts(doc: np.ndarray, tokens: np.ndarray, lengths: list[int], wanted) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and hash of the runs of these lengths that may be among the ``wanted`` hashes."""
    found = [np.zeros((3, 0), dtype=np.int64)]
    if lengths and len(tokens):
        hashed = run_hasher(tokens)
        starts = np.flatnonzero(wanted(hashed(np.arange(len(tokens)), 1)))
        for n in lengths:
            starts_n = starts[starts + n <= len(tokens)]
            starts_n = starts_n[doc[starts_n] == doc[starts_n + n - 1]]
            key = hashed(starts_n, n)
            hit = wanted(key)
            found.append(np.stack([starts_n[hit], np.full(hit.sum(), n), key[hit]]))
    return tuple(np.concatenate(found, axis=1))


def windows_table(rows: DataFrame, wanted=None, lengths: tuple[list[int], list[int]] = ([], [])) -> DataFrame:
    """Rows ``id``, ``position``, ``window`` and ``slots`` (hashed values in order) for ``id``, ``text``.

    With a broadcast :class:`KeyFilter`, only windows that may be in its table,
    and runs of ``lengths`` words or template words that may be whole items. A
    run of words is given once per text, at position -1.
    """

    def work():
        def step(part):
            found = template_windows(as_texts(part.column("text")))
            hit = wanted.value(found["window"]) if wanted else np.ones(len(found["window"]), dtype=bool)
            doc, position, window = (found[c][hit] for c in ("doc", "position", "window"))
            slots = [found["value"][a : a + WINDOW][found["slot"][a : a + WINDOW]] for a in found["at"][hit]]
            if wanted:
                at, _, key = runs_in_texts(found["word_doc"], found["word"], lengths[0], wanted.value)
                own = found["word_doc"][at]
                once = np.unique(mix(key.view(np.uint64) ^ mix(own.astype(np.uint64))), return_index=True)[1]
                t_at, size, t_key = runs_in_texts(found["template_doc"], found["template"], lengths[1], wanted.value)
                t_own = found["template_doc"][t_at]
                doc = np.concatenate([doc, own[once], t_own])
                begins = np.searchsorted(found["template_doc"], t_own)
                position = np.concatenate([position, np.full(len(once), -1), t_at - begins])
                window = np.concatenate([window, key[once], t_key])
                slots += [[]] * len(once)
                slots += [found["value"][a : a + n][found["slot"][a : a + n]] for a, n in zip(t_at, size, strict=True)]
            return {"id": part.column("id").take(pa.array(doc)), "position": position, "window": window, "slots": slots}

        return step

    return map_slices(rows, "id long, position int, window long, slots array<long>", work)


def find_leaks(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` where a document holds a benchmark item.

    ``coverage`` is the share of the item's windows found in place, give or
    take MOVED words, and
    ``changed`` tells whether numbers, names or units differ. Items without a
    usable window match where all their words follow each other, however few
    they are. Texts without words match nothing; rows without an id are left
    out. Repeated rows give one pair. Without matches the result is empty.
    """
    items = benchmark.where("item_id is not null").dropDuplicates(["item_id"])
    items = items.select(F.col("item_id").cast("long").alias("id"), "text")
    items = windows_table(items).unionByName(whole_items(items), allowMissingColumns=True)
    items = materialize(items, name="items")
    keys = items.select("window").union(items.where("first is not null").select("first"))
    wanted = documents.sparkSession.sparkContext.broadcast(KeyFilter(keys))
    # One number per length of an item reaches the driver.
    lengths = items.agg(F.sort_array(F.collect_set("length")), F.sort_array(F.collect_set("template_length"))).first()
    texts = documents.where("doc_id is not null").select(F.col("doc_id").alias("id"), "text")
    held = windows_table(texts, wanted, tuple(lengths))
    own = items.select(
        F.col("id").alias("item_id"), "window", F.col("position").alias("item_position"), F.col("slots").alias("item_slots")
    )
    sizes = items.groupBy(F.col("id").alias("item_id")).agg(F.count_distinct("position").alias("windows"))
    values = F.arrays_zip("item_slots", "slots")
    shift = F.col("position") - F.col("item_position")
    # Distances up to MOVED apart meet in one of two rows of overlapping ranges; single distances count on their own too.
    ranges = [F.floor((shift + moved) / (2 * MOVED)).cast("int") for moved in (0, MOVED)]
    places = F.array(*[F.struct(F.lit(i).alias("kind"), p.alias("place")) for i, p in enumerate([shift, *ranges])])
    placed = (
        held.join(own, "window")
        .withColumn("place", F.explode(places))
        .groupBy(F.col("id").alias("doc_id"), "item_id", "place")
        .agg(
            F.count_distinct("item_position").alias("found"),
            F.array_distinct(F.flatten(F.collect_set(values))).alias("values"),
        )
        .join(sizes, "item_id")
        .where(F.col("found") >= coverage * F.col("windows"))
        # Each value of the item stands for one value of the document.
        .where(F.size("values") == F.size(F.array_distinct(F.col("values")["item_slots"])))
    )
    same = F.forall("values", lambda v: v["item_slots"] == v["slots"])
    return placed.groupBy("doc_id", "item_id").agg(
        F.max(F.col("found") / F.col("windows")).alias("coverage"), F.min(~same).alias("changed")
    )


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
