"""Language identification from character n-grams.

A multinomial logistic regression over TF-IDF weighted character n-grams. It
is trained with follow-the-regularised-leader updates under an elastic-net
penalty, which keeps the weights sparse, and its scores are then calibrated
with one temperature. Document frequencies come from every training row; the
regression is fitted on a bounded sample of them. Scoring is a sum of table
look-ups over all n-grams of a whole text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import labelled_sample, map_slices, mix
from quarry.sources.tables import read_table

#: N-grams of one to this many characters, hashed to BUCKETS features.
LONGEST = 3
BUCKETS = 1 << 16
#: Texts per language that the regression is fitted on.
SAMPLE_ROWS = 600
UNDETERMINED = "und"


def features(text: str) -> np.ndarray:
    """Feature numbers of all n-grams of a lower-cased text; other characters than letters count as one space."""
    code = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    letter = (code > 127) | ((code >= 97) & (code <= 122))
    code = np.where(letter, code, 32)
    code = code[letter | np.append(True, letter[:-1])]
    grams, value = [], np.zeros(len(code), dtype=np.uint64)
    for n in range(min(LONGEST, len(code))):
        value = value[: len(code) - n] * np.uint64(0x100000001B3) + code[n:]
        grams.append(mix(value + np.uint64(n)) & np.uint64(BUCKETS - 1))
    return np.concatenate(grams).astype(np.int64) if grams else np.zeros(0, dtype=np.int64)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def document_frequencies(documents: DataFrame) -> tuple[np.ndarray, int]:
    """How many texts hold each feature, and the number of texts.

    Each task adds up its own counts; at most BUCKETS rows reach the driver.
    """

    def count(batches):
        held, texts, mark = np.zeros(BUCKETS, dtype=np.int64), 0, np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                found = features(text or "")
                at = np.arange(len(found))
                mark[found] = at
                held[found[mark[found] == at]] += 1  # the last place of each distinct feature
                texts += 1
        used = np.flatnonzero(held)
        import pyarrow as pa

        yield pa.RecordBatch.from_arrays(
            [pa.array([*used, -1], pa.int32()), pa.array([*held[used], texts], pa.int64())], ["feature", "n"]
        )

    rows = documents.select("text").mapInArrow(count, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    total = rows.toPandas()
    frequency = np.zeros(BUCKETS)
    inside = total["feature"] >= 0
    frequency[total["feature"][inside]] = total["n"][inside]
    return frequency, int(total["n"][~inside].sum())


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    classes: int,
    epochs: int = 4,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.02,
) -> np.ndarray:
    """Weights (features x classes) by per-coordinate follow-the-regularised-leader updates."""
    z = np.zeros((BUCKETS, classes))
    n = np.zeros((BUCKETS, classes))

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            w = weights(z[at], n[at])
            p = softmax((x @ w)[None])[0]
            p[labels[i]] -= 1
            g = x[:, None] * p
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(z, n)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that makes held-back labels most likely."""
    grid = np.exp(np.linspace(-3, 3, 121))
    if not len(labels):
        return 1.0
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


class LanguageModel:
    """Languages, and one table of calibrated weights per feature and language."""

    def __init__(self, languages: list[str], table: np.ndarray):
        self.languages = languages
        self.table = table

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most likely language and its probability; undetermined without a letter."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        found = features(text)
        scores = np.array([np.take(column, found).sum(dtype=np.float64) for column in self.table])
        p = softmax(scores[None] / len(found))[0]
        best = int(np.argmax(p))
        return self.languages[best], float(p[best])


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of a text and their weights: relative frequency times inverse document frequency."""
    at, counts = np.unique(features(text), return_counts=True)
    return at, counts / max(counts.sum(), 1) * idf[at]


#: Brings relative frequencies to a range where the penalties and learning rate work.
SCALE = 30.0


def train(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit a model on rows ``doc_id``, ``text``, ``lang``; rows with a null text or language are left out."""
    known = documents.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    frequency, texts = document_frequencies(known)
    idf = np.log((1 + texts) / (1 + frequency)) * SCALE
    sample = [
        r
        for r in labelled_sample(known, "lang", "doc_id", sample_rows).select("doc_id", "text", "lang").toLocalIterator()
        if has_letter(r["text"])
    ]
    languages = sorted({r["lang"] for r in sample})
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS), dtype=np.float32))
    sample.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"], r["text"]))
    rows = [tf_idf(r["text"], idf) for r in sample]
    labels = np.array([languages.index(r["lang"]) for r in sample])
    back = np.arange(len(rows)) % 5 == 0  # held back for the temperature
    fit = [r for r, b in zip(rows, back, strict=True) if not b] or rows
    weights = fit_ftrl(fit, labels[~back] if (~back).any() else labels, len(languages))
    scores = np.array([x @ weights[at] for at, x in rows])
    temperature = fit_temperature(scores[back], labels[back])
    return LanguageModel(languages, np.ascontiguousarray((weights * idf[:, None] / temperature).T, dtype=np.float32))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predicted language and its probability for every document.

    A null text, or one without any letter, is ``und`` with score 0; so is
    every text if the model was fitted on no rows. Every row gives one row,
    also for repeated or null ids. Only ``doc_id`` and ``text`` are read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def work():
        def step(part):
            found = [shared.value.predict(t) for t in part.column("text").to_pylist()]
            return {"doc_id": part.column("doc_id"), "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

        return step

    return map_slices(documents.select("doc_id", "text"), "doc_id long, lang_pred string, score double", work)


def held_out(folds: int, fold: int, key: str = "doc_id"):
    """Whether a row belongs to the fold that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the documents table; a fifth of the rows are held out from training."""
    documents = read_table(spark, folder, "documents")
    model = train(documents.where(~held_out(5, 0) & F.col("doc_id").isNotNull()))
    found = identify_languages(documents, model)
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")
