"""Text quality rules: word and line repetition, and compression bands.

Repetitive text compresses far better than prose, and encoded or random text
hardly at all. Each text is compressed whole and in fixed chunks, and each
ratio is held against limits for its length: short texts compress less.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.batches import WHITE_SPACE, map_slices
from quarry.sources.tables import read_table

#: Lowest and highest accepted ratio of plain to compressed size, for texts or chunks below so many bytes.
#: From 1 KB up the lowest lies between base64 text (about 1.3) and prose (over 1.6).
RATIO_LIMITS = (
    (256, 1.0, 3.0),
    (1_024, 1.1, 3.5),
    (4_096, 1.45, 4.5),
    (16_384, 1.5, 5.5),
    (float("inf"), 1.5, 6.5),
)
CHUNK_BYTES = 4_096
#: Share of a text's chunks that may lie outside their limits.
BAD_CHUNK_SHARE = 0.25
SYMBOLS = "#*$%&|<>"

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, bad_chunk_share double"
)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    often = Counter(windows)
    covered, total = 0, 0
    for i, w in enumerate(windows):
        if often[w] > 1:
            total += i + 3 - max(covered, i)
            covered = i + 3
    return total


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE.decode())]
    return len(lines) - len(set(lines))


def within_limits(n_bytes: int, ratio: float) -> bool:
    """Whether a ratio is usual for a text of that length."""
    _, low, high = next(x for x in RATIO_LIMITS if n_bytes < x[0])
    return low <= ratio <= high


def measure(text: str | None, compress) -> tuple:
    """All figures and verdicts of one text, in the order of SCHEMA after ``doc_id``."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    spaces = sum(map(raw.count, [bytes([b]) for b in WHITE_SPACE]))
    repeats = repeated_words(words)
    failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    ratio = len(raw) / len(compress(raw)) if raw else 0.0
    # The last chunk begins early enough to be as long as the others, as short ones compress less.
    starts = [*range(0, len(raw) - CHUNK_BYTES, CHUNK_BYTES), len(raw) - CHUNK_BYTES] if len(raw) > CHUNK_BYTES else []
    chunks = [raw[i : i + CHUNK_BYTES] for i in starts]
    bad = sum(not within_limits(len(c), len(c) / len(compress(c))) for c in chunks) / max(len(chunks), 1)
    return (
        len(words),
        len(text) - spaces,
        sum(map(text.count, SYMBOLS)),
        duplicate_lines(text),
        repeats,
        failed,
        not failed and within_limits(len(raw), ratio) and bad <= BAD_CHUNK_SHARE,
        ratio,
        bad,
    )


def apply_quality_rules(documents: DataFrame) -> DataFrame:
    """Figures per document, whether it fails the base rules, and whether it is kept.

    ``base_failed`` holds for fewer than 50 words, or when over half of them
    lie in repeated three-word windows. ``kept`` asks in addition that the
    compression ratios stay within their limits. A null text counts as empty
    and fails. Every row gives one row, also for repeated or null ids; an
    empty table gives an empty result. Columns other than ``doc_id`` and
    ``text`` are not read.
    """

    def work():
        import zstandard

        compress = zstandard.ZstdCompressor(level=3).compress
        names = [c.split()[0] for c in SCHEMA.split(", ")][1:]

        def step(part):
            rows = [measure(t, compress) for t in part.column("text").to_pylist()]
            return {"doc_id": part.column("doc_id")} | dict(zip(names, map(list, zip(*rows, strict=True)), strict=True))

        return step

    return map_slices(documents.select("doc_id", "text"), SCHEMA, work)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdicts for the documents table."""
    return apply_quality_rules(read_table(spark, folder, "documents"))
