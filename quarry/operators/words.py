"""Word counts under the four tokenisers, plus sketches over words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import TOKENIZERS, first_tab_field, tokens
from quarry.session import materialize


def token_rows(df: DataFrame, tokenizer: str, text: str = "line", keep: Sequence[str] = ("file", "line_no")) -> DataFrame:
    """One row per token: ``keep`` columns, ``token_index`` (0-based) and ``word``."""
    return df.select(
        *keep, F.posexplode(tokens(F.col(text), tokenizer)).alias("token_index", "word")
    ).withColumn("token_index", F.col("token_index").cast("int"))


def tsv_first_fields(df: DataFrame, text: str = "line", keep: Sequence[str] = ("file", "line_no")) -> DataFrame:
    """First tab-separated field of each line as ``field`` (null when empty)."""
    return df.select(*keep, first_tab_field(F.col(text)).alias("field"))


def word_counts(df: DataFrame, tokenizer: str, text: str = "line") -> DataFrame:
    """``(word, count)`` over all rows of ``text``; counts are combined map-side."""
    words = df.select(F.explode(tokens(F.col(text), tokenizer)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_counts_by_tokenizer(df: DataFrame, text: str = "line", tokenizers: Sequence[str] = TOKENIZERS) -> DataFrame:
    """``(tokenizer, word, count)`` for several tokenisers in one scan and one shuffle."""
    tagged = [_tag(tokens(F.col(text), t), t) for t in tokenizers]
    exploded = df.select(F.explode(F.concat(*tagged)).alias("t")).select("t.tokenizer", "t.word")
    return exploded.groupBy("tokenizer", "word").agg(F.count(F.lit(1)).alias("count"))


def _tag(arr, name: str):
    return F.transform(arr, lambda w: F.struct(F.lit(name).alias("tokenizer"), w.alias("word")))


def word_weights(df: DataFrame, tokenizer: str = "whitespace", text: str = "line") -> DataFrame:
    """``(file, word, count, file_count, weight)``: how telling each word is for each file.

    The weight is the word's count in the file times the logarithm of
    (files + 1) / (files with the word + 1), so a word of every file weighs
    nothing. Counts are written before they are joined, so that Spark can
    split the rows of a word that very many files hold.
    """
    n_files = df.select("file").distinct().count()
    words = df.select("file", F.explode(tokens(F.col(text), tokenizer)).alias("word"))
    counts = materialize(words.groupBy("file", "word").agg(F.count(F.lit(1)).alias("count")), name="file-words")
    files = materialize(counts.groupBy("word").agg(F.count(F.lit(1)).alias("file_count")), name="word-files")
    weight = F.col("count") * F.log(F.lit(float(n_files + 1)) / (F.col("file_count") + 1))
    return counts.join(files, "word").select("file", "word", "count", "file_count", weight.alias("weight"))


def distinct_words_per_file(df: DataFrame, tokenizer: str = "whitespace", rsd: float = 0.01) -> DataFrame:
    """Per file: exact token count and a HyperLogLog++ estimate of distinct words.

    HLL sketches merge map-side, so a file holding a third of all lines does
    not concentrate its words in one task. Files without tokens give 0 and 0.
    """
    words = df.select("file", F.explode_outer(tokens(F.col("line"), tokenizer)).alias("word"))
    return words.groupBy("file").agg(
        F.count("word").alias("token_count"),
        F.approx_count_distinct("word", rsd).alias("approx_words"),
    )


def frequent_words(
    df: DataFrame, support: float = 0.001, error: float = 0.0001, tokenizer: str = "whitespace", text: str = "line"
) -> DataFrame:
    """Words with at least ``support`` of all tokens, by mergeable Misra-Gries summaries.

    Each task keeps at most k = ceil(1 / error) counters (plus one Arrow
    batch of exact counts), so memory is bounded whatever the vocabulary.
    Summaries are merged with a Spark aggregation; merged counts
    underestimate by at most ``error`` x N. Every word at or above
    ``support`` x N is reported, none below (support - error) x N.
    """
    import math

    k = math.ceil(1.0 / error)
    words = df.select(F.explode(tokens(F.col(text), tokenizer)).alias("word"))

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            seen += len(batch)
            counts = batch["word"].value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"word": counters.index.astype(object), "approx_count": counters.values})
        out = pd.concat([out, pd.DataFrame({"word": [None], "approx_count": [seen]})], ignore_index=True)
        yield out

    summaries = words.mapInPandas(summarize, "word string, approx_count long")
    # At most (tasks x k) rows; written once because it is read twice (total, then words).
    merged = materialize(summaries.groupBy("word").agg(F.sum("approx_count").alias("approx_count")), name="frequent-words")
    total_row = merged.where(F.col("word").isNull()).first()
    total = int(total_row["approx_count"]) if total_row and total_row["approx_count"] else 0
    return merged.where(
        F.col("word").isNotNull() & (F.col("approx_count") >= F.lit((support - error) * total))
    ).select("word", "approx_count")


def bigram_counts(df: DataFrame, tokenizer: str = "whitespace", text: str = "line") -> DataFrame:
    """Counts of adjacent token pairs within each line: ``(first, second, count)``.

    Pairs never cross lines. They are generated per row and counted with a
    map-side combine, like single words.
    """
    # Tokens are computed once per line into a column; indexing the expression
    # inside the lambda would re-run the tokeniser for every pair.
    toks = F.col("_toks")
    pairs = F.when(
        F.size(toks) >= 2,
        F.arrays_zip(
            F.slice(toks, 1, F.size(toks) - 1).alias("first"), F.slice(toks, 2, F.size(toks) - 1).alias("second")
        ),
    )
    return (
        df.select(tokens(F.col(text), tokenizer).alias("_toks"))
        .select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
