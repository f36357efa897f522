"""Quality of documents by co-training a text and a metadata classifier.

One classifier sees only the text, the other only metadata. Both start from
labelled documents. In each round, each labels the unlabelled documents that it
is surest of, and the other learns from them too. Their calibrated odds are
then added up for every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import NON_SPACE, Texts, as_texts, byte_fold, labelled_sample, map_slices, mix, unit_hash
from quarry.sources.tables import read_table

#: Labelled documents per class, and unlabelled documents, that the classifiers are fitted on.
SAMPLE_ROWS, POOL_ROWS = 3_000, 6_000
ROUNDS = 5
#: Pseudo-labels per class that a classifier passes on in a round, as a share of the pool.
PASSED_ON = 0.05
THRESHOLD = 0.5

_FOLD = byte_fold()
_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>!", b".,;:?", b"\n")
_HASHED = 64


def text_view(texts: Texts) -> np.ndarray:
    """Features of texts alone: character kinds, word lengths and repetition."""
    n = np.maximum(np.diff(texts.offsets), 1)
    found = []
    for kind in _KINDS:
        held = np.concatenate([[0], np.cumsum(np.isin(texts.data, np.frombuffer(kind, np.uint8)))])
        found.append((held[texts.offsets[1:]] - held[texts.offsets[:-1]]) / n)
    words = texts.words(NON_SPACE, _FOLD)
    count = np.bincount(words.doc, minlength=len(texts))
    pairs = np.unique(mix(words.hash ^ mix(words.doc.astype(np.uint64))), return_index=True)[1]
    distinct = np.bincount(words.doc[pairs], minlength=len(texts))
    found += [distinct / np.maximum(count, 1), n / np.maximum(count, 1) / 10, np.log1p(count) / 10, count < 50]
    return np.sqrt(np.abs(np.stack(found, axis=1, dtype=np.float64)))


def metadata_view(source: list, lang: list, characters: list) -> np.ndarray:
    """Features of metadata alone: hashed source and language, and the length class."""
    view = np.zeros((len(source), _HASHED + 3))
    for i, (s, g, c) in enumerate(zip(source, lang, characters, strict=True)):
        for value in (f"s{s}", f"l{g}"):
            code = np.frombuffer(value.encode(), np.uint8).astype(np.uint64)
            view[i, int(mix((code * np.arange(1, len(code) + 1, dtype=np.uint64) ** 3).sum()[None])[0]) % _HASHED] = 1
        size = np.log1p(max(c or 0, 0)) / 10
        view[i, -3:] = size, size * size, c is None
    return view


@dataclass
class Logistic:
    """Logistic regression on standardised features."""

    weights: np.ndarray
    middle: np.ndarray
    width: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> Logistic:
        middle, width = x.mean(axis=0), x.std(axis=0) + 1e-3
        z = np.hstack([(x - middle) / width, np.ones((len(x), 1))])
        w = np.zeros(z.shape[1])
        ridge = penalty * np.eye(len(w))
        for _ in range(12):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -20, 20)))
            curve = (z * (p * (1 - p) + 1e-4)[:, None]).T @ z + ridge
            w -= np.clip(np.linalg.solve(curve, z.T @ (p - y) + ridge @ w), -2, 2)
        return cls(w, middle, width)

    def odds(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of good quality."""
        return np.clip(((x - self.middle) / self.width) @ self.weights[:-1] + self.weights[-1], -20, 20)


@dataclass
class QualityModel:
    text: Logistic
    metadata: Logistic
    combined: Logistic

    def score(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        both = np.stack([self.text.odds(text), self.metadata.odds(metadata)], axis=1)
        return 1 / (1 + np.exp(-self.combined.odds(both)))


def co_train(text: np.ndarray, metadata: np.ndarray, label: np.ndarray, rounds: int = ROUNDS) -> QualityModel:
    """Fit both views and their combination; ``label`` is 1, 0 or, for the pool, -1.

    A fifth of the labelled rows is kept for calibrating and combining the views.
    """
    labelled = np.flatnonzero(label >= 0)
    back, known = labelled[::5], np.setdiff1d(labelled, labelled[::5])
    pool = np.flatnonzero(label < 0)
    views = (text, metadata)
    learned = [label.astype(float), label.astype(float)]
    rows = [known, known]
    share = label[known].mean()
    for done in range(rounds + 1):
        models = [Logistic.fit(v[r], y[r]) for v, r, y in zip(views, rows, learned, strict=True)]
        if done == rounds or not len(pool):
            break
        for own, other in ((0, 1), (1, 0)):
            odds = models[own].odds(views[own][pool])
            order = np.argsort(odds, kind="stable")
            passed = PASSED_ON * (done + 1) * len(pool)
            bad, good = order[: int(passed * (1 - share))], order[len(order) - int(passed * share) :]
            # Only what the classifier is sure of.
            bad, good = pool[bad[odds[bad] < -2]], pool[good[odds[good] > 2]]
            learned[other][bad], learned[other][good] = 0.0, 1.0
            rows[other] = np.concatenate([known, bad, good])
    both = np.stack([m.odds(v[back]) for m, v in zip(models, views, strict=True)], axis=1)
    return QualityModel(*models, Logistic.fit(both, label[back]))


def _views(part) -> tuple[np.ndarray, np.ndarray]:
    columns = [part.column(c).to_pylist() for c in ("source", "lang", "n_chars")]
    return text_view(as_texts(part.column("text"))), metadata_view(*columns)


_COLUMNS = ("doc_id", "text", "source", "lang", "n_chars")


def train(documents: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit a model on labelled documents and a pool of others; none if either class is missing.

    Only feature vectors of a bounded sample reach the driver.
    """
    label = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").alias("_id")).agg(F.max("quality").alias("_label"))
    rows = documents.select(*_COLUMNS)
    known = labelled_sample(rows.join(label, rows["doc_id"] == label["_id"]), "_label", "doc_id", SAMPLE_ROWS, "quality")
    chance = POOL_ROWS / max(rows.count(), 1)
    pool = rows.where(unit_hash("doc_id", salt="pool") < chance)
    pool = pool.join(label, pool["doc_id"] == label["_id"], "left_anti").withColumn("_label", F.lit(-1))

    def work():
        def step(part):
            text, metadata = _views(part)
            return {"doc_id": part.column("doc_id"), "label": part.column("_label"), "text": list(text), "metadata": list(metadata)}

        return step

    sample = known.select(*_COLUMNS, F.col("_label").cast("int")).unionByName(pool.select(*_COLUMNS, "_label"))
    found = map_slices(sample, "doc_id long, label int, text array<double>, metadata array<double>", work).toPandas()
    found = found.sort_values(["doc_id", "label"], kind="stable")
    kinds = set(found["label"]) - {-1}
    if len(kinds) < 2 or (found["label"] >= 0).sum() < 20:
        return None
    return co_train(np.stack(found["text"]), np.stack(found["metadata"]), found["label"].to_numpy())


def classify_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """Chance of good quality for every document, and ``keep`` from THRESHOLD up.

    Null metadata is a value of its own and a null text counts as empty.
    Without a model every score is 0.5 and all are kept. Every row gives one
    row, also for repeated or null ids; an empty table gives an empty result.
    Only ``doc_id``, ``text``, ``source``, ``lang`` and ``n_chars`` are read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def work():
        def step(part):
            score = shared.value.score(*_views(part)) if shared.value else np.full(part.num_rows, 0.5)
            return {"doc_id": part.column("doc_id"), "score": score, "keep": score >= THRESHOLD}

        return step

    return map_slices(documents.select(*_COLUMNS), "doc_id long, score double, keep boolean", work)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores for the documents table, learned from its labels."""
    documents = read_table(spark, folder, "documents")
    return classify_quality(documents, train(documents, read_table(spark, folder, "labels")))
