"""Exact encoding and decoding of whole texts under a merge-type SentencePiece model.

Merging gives every prefix of a text exactly one encoding, so a prefix is
described by its last token alone. A token that ends at a place is that last
token if it is compatible with the last token of the prefix before it, that
is, if merging the two tokens' characters gives these two tokens again. One
pass of an automaton over the text finds the tokens that end at each place,
and the ids follow from the table of last tokens, read backwards.

Merges never reach across some places, such as the start of a word, so a text
falls into chunks there. Each task encodes a distinct chunk once.
"""

from __future__ import annotations

import codecs
import os
import re
import string
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import map_slices, mix
from quarry.sources.tables import read_table

#: Stands for a space inside pieces.
SPACE = "▁"
#: Encoded chunks and tested pairs of tokens kept per task before their dictionary starts afresh. Only speed depends on it.
KNOWN_CHUNKS, KNOWN_PAIRS = 300_000, 1 << 20
#: Chunks up to this many characters are encoded many at a time.
SHORT, TOGETHER = 64, 20_000
UNKNOWN_TEXT = " ⁇ "

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


@dataclass
class Vocabulary:
    """What encoding and decoding need of a model: pieces with their scores and ids, and the special ids."""

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    end_id: int
    special: set[int]
    surfaces: list[bytes] = field(repr=False)

    @cached_property
    def encoder(self) -> Encoder:
        """Built once in each Python worker, so later tasks there find the chunks that earlier ones encoded."""
        return Encoder(self)


def load_vocabulary(path: str) -> Vocabulary:
    """Read a model file. Models that normalise texts or have byte-less unknown characters are refused."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    numbers = range(model.get_piece_size())
    special = {i for i in numbers if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
    pieces = {model.id_to_piece(i): i for i in numbers if i not in special}
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    probe = " A  ﬁÅ　\t. "
    if model.normalize(probe) != SPACE + probe.replace(" ", SPACE) or not all(map(model.is_byte, byte_ids)):
        raise ValueError("expected a model with byte pieces, a space before each text and no other normalisation")
    if any(model.is_unused(i) for i in numbers):
        raise ValueError("models with unused pieces are not supported")
    surfaces = [model.id_to_piece(i).replace(SPACE, " ").encode() for i in numbers]
    for i in special:
        surfaces[i] = UNKNOWN_TEXT.encode() if model.is_unknown(i) else b""
    for b, i in enumerate(byte_ids):
        surfaces[i] = bytes([b])
    scores = {p: model.get_score(i) for p, i in pieces.items()}
    return Vocabulary(scores, pieces, byte_ids, model.eos_id(), special, surfaces)


def merge(text: str, scores: dict[str, float]) -> list[str]:
    """Join the neighbours that form the best piece, the leftmost of equals, until none do."""
    parts = list(text)
    while len(parts) > 1:
        found = [(-scores[p], i) for i, p in enumerate(map(str.__add__, parts, parts[1:])) if p in scores]
        if not found:
            break
        _, i = min(found)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def chunk_pattern(pieces: list[str]) -> re.Pattern:
    """Cuts a text where no piece reaches across.

    Such places are before words, around characters that only stand alone, and
    between marks and other characters, except those that share a piece with a
    mark.
    """
    if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
        return re.compile(".+", re.DOTALL)
    joined = set(chain.from_iterable(p for p in pieces if len(p) > 1)) | {SPACE}
    alone = "".join(re.escape(c) for c in map(chr, range(128)) if c not in joined)
    cuts = [f"[{alone}]"] if alone else []
    marks = "".join(re.escape(c) for c in string.punctuation if c in joined)
    if marks:
        neighbours = re.compile(f"(?=([^{SPACE}{marks}])[{marks}]|[{marks}]([^{SPACE}{marks}]))")
        found = set(chain.from_iterable(chain.from_iterable(map(neighbours.findall, pieces))))
        mixed = "".join(map(re.escape, sorted(found)))
        apart = f"(?![{mixed}])" if mixed else ""
        cuts += [f"{SPACE}*[^{SPACE}{alone}{marks}{mixed}]++{apart}", f"{SPACE}*[{marks}]++{apart}"]
    return re.compile("|".join([*cuts, f"{SPACE}*[^{SPACE}{alone}]+", f"{SPACE}+"]))


class Encoder:
    """Ids of texts, encoding each distinct chunk once.

    Inside, a token is a piece's id, or for a character that is no piece its
    code point beyond all ids. ``_START`` stands before a chunk.
    """

    _START, _OPEN = -1, -2

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        self._scores, self._byte_ids = vocabulary.scores, np.array(vocabulary.byte_ids)
        self._end = np.array([vocabulary.end_id], dtype=np.int32)
        self._beyond = len(vocabulary.surfaces)
        self._pieces = {i: p for p, i in vocabulary.ids.items()}
        self._lengths = np.ones(self._beyond + 1, dtype=np.int64)
        self._automaton = ahocorasick.Automaton()
        for piece, i in vocabulary.ids.items():
            self._automaton.add_word(piece, i)
            self._lengths[i] = len(piece)
        self._automaton.make_automaton()
        used = set(chain.from_iterable(vocabulary.ids))
        self._between = next(c for c in map(chr, range(len(used) + 1)) if c not in used)
        self._chunks = chunk_pattern(list(vocabulary.ids)).findall
        self._known: dict[str, bytes] = {}
        # Tested pairs by hash, with the result in the lowest bit; a newer pair takes an older one's place.
        self._tested = np.full(KNOWN_PAIRS, -1, dtype=np.int64)
        self._follows_cached = lru_cache(KNOWN_PAIRS)(self._follows)

    def _follows(self, before: int, token: int) -> bool:
        """Whether merging keeps two neighbouring tokens, or the first token of a chunk, apart and whole."""
        pair = [self._pieces.get(t) or chr(t - self._beyond) for t in (before, token) if t != self._START]
        return merge("".join(pair), self._scores) == pair

    def _all_follow(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """``_follows`` for many pairs."""
        pair = (before + 1) << 21 | token
        place = (mix(pair.astype(np.uint64)) % np.uint64(KNOWN_PAIRS)).astype(np.int64)
        tested = self._tested[place]
        new = np.flatnonzero(tested >> 1 != pair)
        if len(new):
            distinct, first, number = np.unique(pair[new], return_index=True, return_inverse=True)
            pairs = zip(before[new[first]].tolist(), token[new[first]].tolist(), strict=True)
            result = distinct << 1 | np.array([self._follows(*p) for p in pairs], dtype=np.int64)
            tested[new] = result[number]
            self._tested[place[new]] = tested[new]
        return tested & 1 == 1

    def last_tokens(self, chunk: str) -> np.ndarray:
        """The last token of each prefix of a chunk, the empty one first."""
        last = [self._OPEN] * (len(chunk) + 1)
        last[0] = self._START
        for end, token in self._automaton.iter(chunk):
            if last[end + 1] != self._OPEN:
                continue
            start = end + 1 - len(self._pieces[token])
            if last[start] == self._OPEN:  # no piece ends here, so the character is a token of its own
                last[start] = self._beyond + ord(chunk[start - 1])
            if self._follows_cached(last[start], token):
                last[end + 1] = token
        return np.array([self._beyond + ord(chunk[i - 1]) if t == self._OPEN else t for i, t in enumerate(last)])

    def _last_tokens_together(self, text: str, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The last tokens of many short chunks, joined by a character of no piece, one prefix length after the other."""
        last = np.full(len(text) + 1, self._OPEN, dtype=np.int64)
        last[begin] = self._START
        found = np.fromiter(chain.from_iterable(self._automaton.iter(text)), dtype=np.int64).reshape(-1, 2)
        end, token = found[:, 0] + 1, found[:, 1]
        size = end - np.repeat(begin, length + 1)[end]
        order = np.argsort(size, kind="stable")
        end, token = end[order], token[order]
        start = end - self._lengths[token]
        cuts = np.searchsorted(size[order], np.arange(length.max() + 2))
        characters = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        for n in range(1, length.max() + 1):
            own = slice(cuts[n], cuts[n + 1])
            kept = self._all_follow(last[start[own]], token[own])
            last[end[own][kept]] = token[own][kept]
            at = begin[length >= n] + n
            at = at[last[at] == self._OPEN]
            last[at] = self._beyond + characters[at - 1]
        return last

    def _read_back(self, last: np.ndarray, begin: np.ndarray, length: np.ndarray) -> list[bytes]:
        """Ids of each chunk as packed 32-bit numbers, from the tables of last tokens."""
        on_path = np.zeros(len(last), dtype=bool)
        at = begin + length
        while len(at):
            on_path[at] = True
            at = at - self._lengths[np.minimum(last[at], self._beyond)]
            at = at[last[at] != self._START]
        place = np.flatnonzero(on_path)
        ids, size = last[place], np.ones(len(place), dtype=np.int64)
        characters = np.flatnonzero(ids >= self._beyond)
        raw = [chr(c).encode() for c in (ids[characters] - self._beyond).tolist()]
        size[characters] = [len(b) for b in raw]
        byte = np.repeat(ids >= self._beyond, size)
        ids = np.repeat(ids, size)
        ids[byte] = self._byte_ids[np.frombuffer(b"".join(raw), dtype=np.uint8)]
        packed = ids.astype(np.int32).tobytes()
        ends = 4 * np.append(0, np.cumsum(size))[np.searchsorted(place, np.append(begin, len(last)))]
        return [packed[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]

    def _learn(self, chunks: list[str]) -> None:
        short = [c for c in chunks if len(c) <= SHORT]
        for i in range(0, len(short), TOGETHER):
            part = short[i : i + TOGETHER]
            length = np.array([len(c) for c in part])
            begin = np.cumsum(length + 1) - length - 1
            last = self._last_tokens_together(self._between.join(part), begin, length)
            self._known.update(zip(part, self._read_back(last, begin, length), strict=True))
        for c in chunks:
            if len(c) > SHORT:
                self._known[c] = self._read_back(self.last_tokens(c), np.array([0]), np.array([len(c)]))[0]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """All ids of each text and the end id; a null text is empty."""
        cut = [self._chunks(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self._known) > KNOWN_CHUNKS:
            self._known = {}
        self._learn([c for c in set(chain.from_iterable(cut)) if c not in self._known])
        find = self._known.__getitem__
        return [np.append(np.frombuffer(b"".join(map(find, c)), dtype=np.int32), self._end) for c in cut]


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text of a list of ids, without the space that stands before every text."""
    return decode_lists(np.array(ids, dtype=np.int32), np.array([0, len(ids)]), vocabulary)[0]


def decode_lists(values: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> list[str]:
    """``decode`` for many lists, laid end to end in ``values`` and parted at ``offsets``."""
    surfaces = pa.array(vocabulary.surfaces, pa.large_binary()).take(pa.array(values))
    _, places, data = surfaces.buffers()
    place = np.frombuffer(places, dtype=np.int64)[: len(values) + 1]
    data = memoryview(data or b"")
    filled, empty = np.diff(place) > 0, np.flatnonzero(np.diff(place) == 0)
    # The first id with a text of its own decides whether the list starts with the space to leave out.
    first = np.append(np.flatnonzero(filled), len(values))
    first = first[np.searchsorted(first, offsets[:-1])]
    spaced = np.array([s[:1] == b" " and i not in vocabulary.special for i, s in enumerate(vocabulary.surfaces)])
    begins = place[offsets[:-1]]
    inside = first < offsets[1:]
    begins[inside] += spaced[values[first[inside]]]
    # Control ids have no text, but bytes on their two sides do not form a character.
    cuts = np.searchsorted(empty, offsets).tolist()
    stops, ends = place[empty].tolist(), place[offsets[1:]].tolist()
    texts = []
    for begin, end, a, b in zip(begins.tolist(), ends, cuts, cuts[1:], strict=False):
        parts = []
        for stop in [*stops[a:b], end]:
            if stop > begin:
                parts.append(str(data[begin:stop], "utf-8", "each_byte"))
                begin = stop
        texts.append("".join(parts))
    return texts


def encode_texts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Rows ``doc_id``, ``ids`` with the ids of each whole text and the end id.

    A null or empty text has the end id only. Every row gives one row, also
    for repeated or null ids; an empty table gives an empty result. Columns
    other than ``doc_id`` and ``text`` are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def work():
        encoder = shared.value.encoder

        def step(part):
            ids = encoder.encode(part.column("text").to_pylist())
            offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
            return {"doc_id": part.column("doc_id"), "ids": pa.ListArray.from_arrays(offsets, np.concatenate(ids))}

        return step

    return map_slices(documents.select("doc_id", "text"), "doc_id long, ids array<int>", work)


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Rows ``doc_id``, ``ids``, ``text`` with the text that each list of ids stands for; null gives an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batches):
        for batch in batches:
            ids = batch.column("ids")
            texts = decode_lists(ids.values.to_numpy(), ids.offsets.to_numpy(), shared.value)
            columns = [batch.column("doc_id"), ids, pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(work, "doc_id long, ids array<int>, text string")


def document_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode the documents table under ``piece_bpe_32k.model`` in TOKENIZER_DIR.

    Gives the number of ids and digests of the ids and of the decoded text, by
    which two runs or two implementations can be compared.
    """
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    both = decode_ids(encode_texts(read_table(spark, folder, "documents"), vocabulary), vocabulary)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
