"""Token counts of whole texts under a byte-level BPE tokenizer file.

A byte-level BPE never merges across pre-tokens, and a single space between
two other characters always begins a new pre-token. So a text's count is the
sum over its space-bounded pre-tokens. Each task encodes a distinct pre-token
once, joins those counts to the pre-token frequencies of each document and
sums. No list of token ids is kept for any document, and nothing is shuffled.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import map_slices
from quarry.sources.tables import read_table

#: Known pre-tokens kept per task before the dictionary starts afresh. Only speed depends on it.
KNOWN_PRE_TOKENS = 500_000

# How byte-level BPE cuts text into words, numbers, punctuation and white space.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Runs of Unicode white space that are too long for the pattern's look-ahead.
_LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
_SINGLE_SPACE = re.compile(r"(?<!\s) (?!\s)")
# Marks a piece with white space at an edge, where its neighbours decide how it is cut.
_UNDECIDED = -(1 << 60)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary, and that byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def load_encoding(tokenizer_json: str):
    """The file's merges as a ``tiktoken`` encoding, which counts single words several times faster."""
    import tiktoken

    spec = json.loads(tokenizer_json)
    cut = spec.get("pre_tokenizer") or {}
    if spec["model"]["type"] != "BPE" or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or spec.get("normalizer"):
        raise ValueError("expected a byte-level BPE without normaliser or added space")
    special = {t["content"] for t in spec.get("added_tokens") or []}
    byte = byte_characters()
    ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("file", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={}), special


class PieceCounter:
    """Counts tokens of texts, encoding each distinct pre-token once."""

    def __init__(self, tokenizer_json: str):
        self._encoding, special = load_encoding(tokenizer_json)
        longest_first = sorted(special, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first))) if special else None
        self._known: dict[str, int] = {}

    def _pieces(self, text: str) -> int:
        total, start = 0, 0
        for blanks in _LONG_BLANKS.finditer(text) if len(text) >= 10_000 else ():
            # A run of white space is a pre-token, except that its last character goes with the text that follows.
            end = blanks.end() - (blanks.end() < len(text))
            total += len(self._encoding.encode_ordinary(text[start : blanks.start()]))
            total += len(self._encoding._encode_single_piece(text[blanks.start() : end]))
            start = end
        return total + len(self._encoding.encode_ordinary(text[start:]))

    def _learn(self, words: list[str]) -> None:
        """Count the pieces of words that follow a single space."""
        for w in words:
            self._known[w] = self._pieces(" " + w) if w and w == w.strip() else _UNDECIDED

    def _count(self, text: str) -> int:
        """Tokens of a text without special strings."""
        head, *rest = text.split(" ")
        frequency = Counter(rest)
        known = self._known
        if new := [w for w in frequency if w not in known]:
            self._learn(new)
        total = sum([known[w] * n for w, n in frequency.items()])
        if total >= 0 and (not rest or head == head.rstrip()):
            return self._pieces(head) + total
        return sum(self._pieces(p) * n for p, n in Counter(self._uneven(text)).items())

    @staticmethod
    def _uneven(text: str) -> list[str]:
        """Pre-tokens of a text in which spaces meet other white space."""
        head, *rest = _SINGLE_SPACE.split(text)
        return [head, *[" " + r for r in rest]]

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; a special string inside a text is one token."""
        if len(self._known) > KNOWN_PRE_TOKENS:
            self._known = {}
        parts = [self._special.split(t or "") if self._special else [t or ""] for t in texts]
        return [len(p) - 1 + sum(map(self._count, p)) for p in parts]


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every text, and whether the tokens exceed ``limit``.

    ``tokenizer_path`` names a byte-level BPE file of the ``tokenizers``
    library; the driver reads it once and sends it to the tasks. Special
    strings inside texts count as one token each, and none are added. A null
    or empty text has no bytes and no tokens. Rows with equal or null ids
    stay separate rows; an empty table gives an empty result. Columns other
    than ``doc_id`` and ``text`` are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        source = documents.sparkSession.sparkContext.broadcast(f.read())

    def work():
        counter = PieceCounter(source.value)

        def step(part):
            texts = part.column("text").to_pylist()
            return {
                "doc_id": part.column("doc_id"),
                "n_bytes": part.column("n_bytes"),
                "n_tokens": counter.count(texts),
            }

        return step

    rows = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = map_slices(rows, "doc_id long, n_bytes long, n_tokens long", work)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the documents table under the tokenizer ``byte_bpe_50k.json`` in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, folder, "documents"), path)
