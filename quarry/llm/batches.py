"""Arrow batches of texts as flat byte arrays, and sampling of labelled rows.

Operators that run numpy inside Spark tasks read texts through this module.
A batch of texts is one ``uint8`` array plus offsets, so a whole batch is
tokenised and hashed with a few vectorised passes instead of a loop per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Bytes of text handled at once; one longer text is a slice of its own.
SLICE_BYTES = 2_000_000

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def byte_fold(lower: bool = True) -> np.ndarray:
    """Table that maps each byte to itself, with A-Z lower-cased if asked for."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    return table


def byte_mask(breaks: bytes) -> np.ndarray:
    """Table that is true for every byte that belongs to a word."""
    mask = np.ones(256, dtype=bool)
    mask[list(breaks)] = False
    return mask


#: Words are everything between ASCII white space.
NON_SPACE = byte_mask(WHITE_SPACE)
#: Words are ASCII letters and digits and every non-ASCII character.
LETTERS_DIGITS = byte_mask(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


#: A fixed random 64-bit value per byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def run_hasher(tokens: np.ndarray) -> Callable[[np.ndarray, int], np.ndarray]:
    """A function that hashes runs of tokens, given where they start and their common length."""
    sums = np.zeros(len(tokens) + 1, dtype=np.uint64)
    np.cumsum(mix(tokens) * _powers(_BASE, len(tokens)), out=sums[1:])
    back = _powers(_INVERSE, len(tokens) + 1)
    return lambda start, length: mix((sums[start + length] - sums[start]) * back[start] + np.uint64(length)).view(np.int64)


@dataclass
class Words:
    """The words of a slice of texts, in order: text index, byte range and hash of each."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


@dataclass
class Texts:
    """A slice of texts as bytes; a null text is empty."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, is_word: np.ndarray, fold: np.ndarray) -> Words:
        """Maximal runs of word bytes, hashed after folding. Equal words have equal hashes."""
        size = len(self.data)
        inside = np.zeros(size + 2, dtype=bool)
        inside[1:-1] = is_word[self.data]
        at_start = np.zeros(size + 1, dtype=bool)
        at_start[self.offsets] = True
        start = np.flatnonzero(inside[1:] & (~inside[:-1] | at_start))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | at_start))
        doc = np.searchsorted(self.offsets, start, side="right") - 1
        # A polynomial in the word's bytes, from prefix sums over the whole slice.
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[fold[self.data]] * _powers(_BASE, size), out=sums[1:])
        value = (sums[end] - sums[start]) * _powers(_INVERSE, size + 1)[start]
        return Words(doc, start, end, mix(value + (end - start).astype(np.uint64)))


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of at most SLICE_BYTES of text each."""
    texts = batch.column(column)
    lengths = np.nan_to_num(pc.binary_length(texts).to_numpy(zero_copy_only=False)).astype(np.int64)
    group = np.cumsum(lengths) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)


def as_texts(column: pa.Array) -> Texts:
    """The bytes and offsets of a string column."""
    column = pc.fill_null(column, "")
    column = pa.concat_arrays([column]) if column.offset else column
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def map_slices(
    df: DataFrame, schema: str | StructType, work: Callable[[], Callable[[pa.RecordBatch], dict]], text: str = "text"
) -> DataFrame:
    """Apply ``work`` to slices of texts inside Spark tasks.

    ``work()`` runs once per task, so it can build what the task needs, and
    returns the function applied to every slice. That function gives the
    output columns by name, as arrays.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def run(batches):
        arrow = to_arrow_schema(target)
        step = work()
        for batch in batches:
            for part in text_slices(batch, text):
                columns = step(part)
                yield pa.RecordBatch.from_arrays(
                    [
                        c if isinstance(c := columns[f.name], pa.Array) and c.type == f.type
                        else c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, type=f.type)
                        for f in arrow
                    ],
                    schema=arrow,
                )

    return df.mapInArrow(run, target)


def unit_hash(*columns: Column | str, salt: str = "") -> Column:
    """A reproducible number in [0, 1) from the given columns."""
    return F.pmod(F.xxhash64(*columns, F.lit(salt)), F.lit(1 << 30)) / float(1 << 30)


def labelled_sample(df: DataFrame, label: str, key: str, rows: int, salt: str = "sample") -> DataFrame:
    """About ``rows`` rows per value of ``label``, chosen by the hash of ``key``.

    Only for fitting classifiers: the number of rows that reaches the driver
    stays bounded however large the table is. Rows with a null label are left
    out. Only the counts per label value are collected.
    """
    counts = df.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    if not counts:
        return df.where(F.lit(False))
    keep = [(F.col(label) == r[label]) & (unit_hash(key, salt=salt) < rows / r["count"]) for r in counts]
    return df.where(reduce(lambda a, b: a | b, keep))
