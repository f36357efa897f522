"""Licence notices in texts, by fixed phrases and by similarity to known notices.

The similarity search is an exact set join with native Spark functions. A
notice is found in a block of words that holds at least ``CONTAINMENT`` of the
notice's distinct words. Blocks follow the notices' lengths, so that words
scattered over a longer passage do not make a short notice. Words are ordered by how many documents hold them.
A block that reaches the threshold must hold one of the notice's few rarest
words (prefix filter), hold enough of the notices' words at all (length
filter), and have enough of them left after the first shared one (positional
filter). Only what passes is compared in full.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize
from quarry.sources.tables import read_table

#: Phrases that name a licence wherever their words stand next to each other.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Common licence notices and their labels.
NOTICES = (
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files, to deal in the software without restriction",
    ),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("gpl-2", "Licensed under the GNU General Public License, version 2"),
    ("gpl-3", "Licensed under the GNU General Public License, version 3"),
    ("lgpl", "Licensed under the GNU Lesser General Public License"),
    ("mpl-2", "Subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    ("cc-by", "Licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
)

#: Names of the Creative Commons licences as patterns of lower-case words; a block that has one holds its mark.
VARIANTS = {
    "+by": r"\battribution (?!(?:cc by )?(?:nc |sa |nd |non ?commercial|share ?alike|no ?deriv))",
    "+nc": r"\battribution (?:share ?alike )?non ?commercial\b",
    "+sa": r"\battribution (?:non ?commercial )?share ?alike\b",
}
#: Words and marks that tell a licence from others with nearly the same notice; a block must hold all of them.
REQUIRED = {"mpl-2": ["2"], "cc-by": ["+by", "4"], "cc-by-nc": ["+nc", "4"], "cc-by-sa": ["+sa", "4"]}

#: Share of a notice's distinct words that a block must hold.
CONTAINMENT = 0.9

#: Words between the starts of two blocks, for notices of up to two words less; blocks are twice as long.
STEPS = (7, 14, 50)

# Words are ASCII letters and digits and all characters beyond ASCII.
_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def notice_words(text: str) -> list[str]:
    """Distinct lower-case words of a notice, in order."""
    return list(dict.fromkeys(re.findall(r"[0-9a-z]+", text.lower())))


def needed(n_words: int, containment: float = CONTAINMENT) -> int:
    """Words that a block must share with a notice of ``n_words`` distinct words."""
    return math.ceil(containment * n_words - 1e-9)


def _count_words(c: Column) -> Column:
    return F.regexp_count(c, F.lit(f"{_WORD}+")).cast("long")


def _phrase_pattern(phrase: str) -> str:
    return f"(?i)(?<!{_WORD}){f'{_BREAK}+'.join(phrase.split())}(?!{_WORD})"


def has_phrase(text: Column, phrase: str) -> Column:
    """Whether a text holds a phrase; only texts with all its words are matched against the pattern."""
    words = sorted(phrase.split(), key=len, reverse=True)
    return reduce(lambda a, b: a & b, [F.lower(text).contains(w) for w in words]) & text.rlike(_phrase_pattern(phrase))


def phrase_matches(text: Column, n_words: Column, found: Column) -> dict[str, Column]:
    """Number of phrase matches, their first and last word position, and the labels found.

    ``found`` is an array with one boolean per phrase.
    """
    total, firsts, lasts, labels = F.lit(0), [], [], []
    for i, (phrase, label) in enumerate(PHRASES.items()):
        parts = F.split(text, _phrase_pattern(phrase), -1)
        total = total + F.when(found[i], F.size(parts) - 1).otherwise(0)
        firsts.append(F.when(found[i], _count_words(F.element_at(parts, 1))))
        lasts.append(F.when(found[i], n_words - _count_words(F.element_at(parts, -1)) - len(phrase.split())))
        labels.append(F.when(found[i], F.lit(label)))
    return {
        "n_base": total.cast("long"),
        "first_word": F.least(*firsts),
        "last_word": F.greatest(*lasts),
        "base": F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))),
    }


def _literals(words) -> Column:
    return F.array(*map(F.lit, words))


def _split_words(text: str = "text") -> Column:
    """Lower-case words of a text; the first and last may be empty."""
    return F.split(F.lower(text), f"{_BREAK}+")


def _marks(words: Column) -> Column:
    """Marks of VARIANTS that the words of a block hold."""
    text = F.array_join(words, " ")
    found = F.array_compact(F.array(*[F.when(text.rlike(p), F.lit(mark)) for mark, p in VARIANTS.items()]))
    return F.when(F.array_contains(words, "attribution"), found).otherwise(F.array().cast("array<string>"))


def _step_mark(step: int) -> str:
    return f"+{step}"


class NoticeIndex:
    """The notices with their words in one global order, rarest in the corpus first."""

    def __init__(self, documents: DataFrame, containment: float):
        notices = [notice_words(text) for _, text in NOTICES]
        vocabulary = sorted({w for n in notices for w in n})
        # One row per notice word reaches the driver.
        held = documents.select(F.explode(F.array_intersect(_split_words(), _literals(vocabulary))).alias("word"))
        frequency = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
        self.words = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))
        self.notices = [sorted(n, key=self.words.index) for n in notices]
        self.needed = [needed(len(n), containment) for n in notices]
        #: A block that reaches the threshold holds one of a notice's first words.
        self.prefixes = [n[: len(n) - k + 1] for n, k in zip(self.notices, self.needed, strict=True)]
        lengths = [len(re.findall(r"[0-9a-z]+", text.lower())) for _, text in NOTICES]
        self.steps = [min(s for s in STEPS if s >= n + 2) for n in lengths]

    def _blocks_of(self, words: Column, step: int) -> Column:
        """Blocks for the notices of one step: their words in the global order, the marks and the step's own mark."""
        own = [i for i, s in enumerate(self.steps) if s == step]
        held = {w for i in own for w in self.notices[i]}
        vocabulary = _literals(w for w in self.words if w in held)

        def block(start: Column) -> Column:
            part = F.slice(words, start, 2 * step)
            return F.concat(F.array_intersect(vocabulary, part), _marks(part), F.array(F.lit(_step_mark(step))))

        cut = F.transform(F.sequence(F.lit(1), F.size(words), F.lit(step)), block)
        rare = _literals(sorted({w for i in own for w in self.prefixes[i]}))
        least = min(self.needed[i] for i in own)
        found = F.when(F.arrays_overlap(words, rare), F.filter(cut, lambda b: F.size(b) > least))
        return F.coalesce(found, F.array().cast("array<array<string>>"))

    def blocks(self, words: Column) -> Column:
        """The notices' words in each block of a text that may match, in the global order, and then its marks."""
        return F.concat(*[self._blocks_of(words, step) for step in sorted(set(self.steps))])

    def prefix_table(self, spark: SparkSession) -> DataFrame:
        """One row per notice and prefix word."""
        rows = [
            (w, label, position, n, k, [*REQUIRED.get(label, []), _step_mark(step)])
            for (label, _), n, k, prefix, step in zip(NOTICES, self.notices, self.needed, self.prefixes, self.steps, strict=True)
            for position, w in enumerate(prefix)
        ]
        return spark.createDataFrame(
            rows, "word string, label string, position int, notice array<string>, needed int, required array<string>"
        )


def match_notices(blocks: DataFrame, index: NoticeIndex) -> DataFrame:
    """Join blocks (``row_key``, ``block``) with the notices they hold: labels and best containment per key."""
    size, shared = F.size("notice"), F.size(F.array_intersect("notice", "block"))
    rest = F.least(size - F.col("position"), F.size("block") - F.col("block_position"))
    return (
        blocks.select("row_key", "block", F.posexplode("block").alias("block_position", "word"))
        .join(F.broadcast(index.prefix_table(blocks.sparkSession)), "word")
        .where((rest >= F.col("needed")) & (shared >= F.col("needed")))
        .where(F.size(F.array_except("required", "block")) == 0)
        .groupBy("row_key")
        .agg(F.collect_set("label").alias("similar"), F.max(shared / size).alias("containment"))
    )


def scan_licenses(documents: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Words, phrase matches and licence labels of every document.

    ``labels`` joins the labels of phrases and of similar notices; ``score`` is
    the best share of a notice that was found, 1 for a phrase and 0 for
    neither. A null text has no words. Every row gives one row, also for
    repeated or null ids; an empty table gives an empty result. Columns other
    than ``doc_id`` and ``text`` are not read.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    index = NoticeIndex(rows, containment)
    edges = sum(F.when(F.element_at("words", i) == "", 1).otherwise(0) for i in (1, -1))
    n_words = F.when(F.col("text").rlike(_WORD), F.size("words") - edges).otherwise(0).cast("long")
    found = F.array(*[has_phrase(F.col("text"), p) for p in PHRASES]).alias("found")
    split = rows.select("doc_id", "text", found, _split_words().alias("words"))
    matches = phrase_matches(F.col("text"), F.col("n_words"), F.col("found"))
    # Texts are read once here: what follows needs only this narrow table.
    scanned = materialize(
        split.select("doc_id", "text", "found", n_words.alias("n_words"), index.blocks(F.col("words")).alias("blocks"))
        .select(
            "doc_id",
            F.xxhash64("doc_id", "text").alias("row_key"),
            "n_words",
            "blocks",
            *[c.alias(name) for name, c in matches.items()],
        ),
        name="licenses",
    )
    similar = match_notices(scanned.select("row_key", F.explode("blocks").alias("block")), index)
    all_labels = F.array_sort(F.array_union("base", F.coalesce("similar", F.array().cast("array<string>"))))
    return scanned.join(similar, "row_key", "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(all_labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of the documents table."""
    return scan_licenses(read_table(spark, folder, "documents"))
