"""Toxicity scores of whole texts from overlapping windows of words.

Every window of a text is scored by a bidirectional recurrent network with
attention over its words. A word's inputs come from the word itself and from
its character trigrams: how much oftener each occurs in toxic documents, and a
fixed random code. The highest window decides, calibrated on labelled rows.
Odds, network and calibration are fitted on separate parts of a bounded sample.
"""

from __future__ import annotations

import pickle
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm import recurrent
from quarry.llm.batches import LETTERS_DIGITS, Texts, as_texts, byte_fold, labelled_sample, map_slices, mix
from quarry.llm.language_id import held_out
from quarry.sources.tables import read_table

#: Words in a window, and from one window's start to the next.
WINDOW, STEP = 64, 48
#: Rows of the hashed tables of words and of character trigrams, and inputs taken from each.
WORD_ROWS, TRIGRAM_ROWS, INPUTS = 1 << 18, 1 << 14, 4
#: Labelled documents per class that the model is fitted on.
SAMPLE_ROWS = 1_500
THRESHOLD = 0.3
_GROUP = 2_048  # windows scored at once
_FOLD = byte_fold()


@dataclass
class Slice:
    """The words of some texts, as positions in a list of distinct words."""

    begins: np.ndarray  # first word of each text, and the end
    word: np.ndarray
    rows: np.ndarray  # row of each distinct word in the word table
    trigrams: np.ndarray  # rows of all distinct words' trigrams
    edges: np.ndarray  # first trigram of each distinct word


def read_words(texts: Texts) -> Slice:
    """Cut texts into words and look up which table rows describe each distinct word."""
    words = texts.words(LETTERS_DIGITS, _FOLD)
    distinct, first, number = np.unique(words.hash, return_index=True, return_inverse=True)
    length = (words.end - words.start)[first]
    edges = np.cumsum(length) - length
    at = np.arange(length.sum()) - np.repeat(edges, length) + np.repeat(words.start[first], length)
    letter = _FOLD[texts.data[at]].astype(np.uint64)
    before, after = np.roll(letter, 1), np.roll(letter, -1)
    before[edges] = 0
    after[edges + length - 1] = 0
    trigram = mix((before * np.uint64(256) + letter) * np.uint64(256) + after)
    return Slice(
        np.searchsorted(words.doc, np.arange(len(texts) + 1)),
        number,
        (distinct % np.uint64(WORD_ROWS)).astype(np.int64),
        (trigram % np.uint64(TRIGRAM_ROWS)).astype(np.int64),
        edges,
    )


def cut_windows(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over every text: word positions, which are real, and each window's text."""
    n = np.diff(begins)
    count = np.where(n > 0, np.maximum(np.ceil((n - WINDOW) / STEP), 0) + 1, 0).astype(np.int64)
    doc = np.repeat(np.arange(len(n)), count)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    # The last window ends with the text, so that it is as full as the others.
    start = np.minimum(nth * STEP, np.maximum(n[doc] - WINDOW, 0))
    at = start[:, None] + np.arange(WINDOW)
    real = at < n[doc][:, None]
    return np.where(real, at + begins[doc][:, None], 0), real, doc


def log_odds(held: np.ndarray, toxic: np.ndarray, rows: int, prior: float = 2.0) -> np.ndarray:
    """How much oftener each table row occurs in toxic documents; ``held`` has pairs of document and row."""
    pairs = np.unique(held, axis=0)
    yes = np.bincount(pairs[toxic[pairs[:, 0]], 1], minlength=rows)
    no = np.bincount(pairs[~toxic[pairs[:, 0]], 1], minlength=rows)
    share = max(toxic.sum(), 1) / max((~toxic).sum(), 1)
    return np.log((yes + prior) / (no * share + prior)).astype(np.float32)


@dataclass
class ToxicityModel:
    """Word and trigram tables, network weights and the calibration of the highest window."""

    words: np.ndarray
    trigrams: np.ndarray
    network: dict[str, np.ndarray] = field(default_factory=dict)
    slope: float = 1.0
    offset: float = 0.0
    #: Stands for the highest window of a text without words.
    neutral: float = -4.0

    def vectors(self, part: Slice) -> np.ndarray:
        """Inputs of each distinct word."""
        if not len(part.rows):
            return np.zeros((1, 2 * INPUTS), dtype=np.float32)
        length = np.diff(np.append(part.edges, len(part.trigrams)))[:, None]
        spelling = np.add.reduceat(self.trigrams[part.trigrams], part.edges, axis=0) / length
        return np.concatenate([self.words[part.rows], spelling], axis=1, dtype=np.float32)

    def window_scores(self, part: Slice, windows: np.ndarray, real: np.ndarray) -> np.ndarray:
        projected = recurrent.project(self.network, self.vectors(part))
        word = part.word if len(part.word) else np.zeros(1, dtype=np.int64)
        scores = [
            recurrent.run(self.network, projected, word[windows[i : i + _GROUP]], real[i : i + _GROUP])
            for i in range(0, len(windows), _GROUP)
        ]
        return np.concatenate(scores) if scores else np.zeros(0, dtype=np.float32)

    def text_scores(self, texts: Texts) -> np.ndarray:
        """Calibrated probability for each text; all texts without words get the same low one."""
        raw = self.slope * self.highest_windows(texts) + self.offset
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))

    def highest_windows(self, texts: Texts) -> np.ndarray:
        """Score of each text's highest window."""
        part = read_words(texts)
        windows, real, doc = cut_windows(part.begins)
        highest = np.full(len(texts), -np.inf)
        np.maximum.at(highest, doc, self.window_scores(part, windows, real))
        return np.where(np.isfinite(highest), highest, self.neutral)


def fit_network(model: ToxicityModel, texts: Texts, toxic: np.ndarray, batches: int = 250, batch: int = 64) -> None:
    """Train on the most telling window of each text, chosen anew in every pass, and a random one of clean texts."""
    part = read_words(texts)
    windows, real, doc = cut_windows(part.begins)
    vectors = model.vectors(part)
    score = (vectors[part.word[windows], 0] * real).sum(axis=1)
    steps, random = recurrent.Adam(0.01), np.random.default_rng(5)
    while steps.step < batches:
        order = np.lexsort((score, doc))
        top = order[np.append(doc[order][1:] != doc[order][:-1], True)]
        other = random.permutation(len(doc))[: len(top)]
        chosen = random.permutation(np.concatenate([top, other[~toxic[doc[other]]]]))
        for i in range(0, len(chosen), batch):
            own = chosen[i : i + batch]
            truth = toxic[doc[own]]
            g = recurrent.gradients(
                model.network,
                vectors,
                part.word[windows[own]],
                real[own],
                lambda s, truth=truth: (recurrent.sigmoid(s) - truth) / len(truth),
            )
            steps.apply(model.network, g)
        score = model.window_scores(part, windows, real)


def fit_calibration(model: ToxicityModel, scores: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> None:
    """Slope and offset by weighted logistic regression on standardised scores, slightly regularised."""
    middle, width = scores.mean(), max(scores.std(), 1e-3)
    x = np.stack([(scores - middle) / width, np.ones(len(scores))], axis=1)
    w = np.array([1.0, 0.0])
    for _ in range(2_000):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= 0.5 * (x.T @ (weight * (p - toxic)) / weight.sum() + 0.002 * w)
    model.slope = max(float(w[0] / width), 1e-3)
    model.offset = float(w[1] - model.slope * middle)


def _as_texts(texts: list[str]) -> Texts:
    return as_texts(pa.array(texts, type=pa.large_string()))


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel | None:
    """Fit a model on rows ``doc_id``, ``text``, ``toxic``; none if either class is missing.

    Rows with a null text or label are left out. One task fits the model on
    about ``sample_rows`` rows of each class; the driver only gets the weights.
    """
    known = labelled.where("text is not null and toxic in (0, 1)").select("doc_id", "text", "toxic")
    counts = label_counts(known)
    if len(counts) < 2:
        return None
    return fit_in_task(labelled_sample(known.where("doc_id is not null"), "toxic", "doc_id", sample_rows), counts)


def label_counts(known: DataFrame) -> dict[int, int]:
    """Rows of each label."""
    return {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}


def fit_in_task(sample: DataFrame, counts: dict[int, int]) -> ToxicityModel | None:
    """Fit a model on a bounded sample of rows ``doc_id``, ``text``, ``toxic`` in one task."""

    def work(batches):
        rows = sorted((r["doc_id"], r["text"], r["toxic"]) for batch in batches for r in batch.to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(rows, counts))], pa.binary())], ["model"])

    fitted = sample.select("doc_id", "text", "toxic").repartition(1).mapInArrow(work, "model binary").collect()
    return pickle.loads(fitted[0]["model"]) if fitted else None


def fit(rows: list[tuple[int, str, int]], counts: dict[int, int]) -> ToxicityModel | None:
    """Fit a model on sorted rows of id, text and label; ``counts`` has the labels of the whole table."""
    toxic = np.array([label == 1 for _, _, label in rows], dtype=bool)
    if len(set(toxic.tolist())) < 2:
        return None
    # Each class is dealt to odds (3 of 6), network (2 of 6) and calibration (1 of 6).
    nth = np.where(toxic, np.cumsum(toxic), np.cumsum(~toxic)) % 6
    texts = [text for _, text, _ in rows]

    def pick(*parts):
        at = np.flatnonzero(np.isin(nth, parts))
        return _as_texts([texts[i] for i in at]), toxic[at]

    first, first_toxic = pick(0, 2, 4)
    part = read_words(first)
    doc = np.repeat(np.arange(len(first)), np.diff(part.begins))
    length = np.diff(np.append(part.edges, len(part.trigrams)))
    spelled = np.repeat(np.arange(len(part.rows)), length)
    words = np.unique(np.stack([doc, part.word], axis=1), axis=0)
    order = np.argsort(words[:, 1], kind="stable")
    often = np.bincount(words[:, 1], minlength=len(part.rows))
    from_word = np.cumsum(often) - often
    repeat = often[spelled]
    at = np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat) + np.repeat(from_word[spelled], repeat)
    held = np.stack([words[order][at, 0], np.repeat(part.trigrams, repeat)], axis=1)
    code = np.random.default_rng(3)
    tables = [code.normal(size=(n, INPUTS)).astype(np.float32) * 0.3 for n in (WORD_ROWS, TRIGRAM_ROWS)]
    tables[0][:, 0] = log_odds(np.stack([doc, part.rows[part.word]], axis=1), first_toxic, WORD_ROWS)
    tables[1][:, 0] = log_odds(held, first_toxic, TRIGRAM_ROWS)
    model = ToxicityModel(*tables, recurrent.new_parameters(2 * INPUTS))
    fit_network(model, *pick(1, 3))
    last, last_toxic = pick(5)
    model.neutral = float(model.highest_windows(last).min(initial=model.neutral))
    if last_toxic.any() and not last_toxic.all():
        p = model.text_scores(last)
        share = np.where(last_toxic, counts[1] / last_toxic.sum(), counts[0] / (~last_toxic).sum())
        fit_calibration(model, np.log(p / (1 - p)), last_toxic, share * len(last_toxic) / sum(counts.values()))
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel | None, carried: Sequence[str] = ()) -> DataFrame:
    """Toxicity of every document: ``score`` from 0 to 1, and ``predicted`` 1 from THRESHOLD up.

    Empty and null texts get a low score. Without a model every score is 0.
    Every row gives one row, also for repeated or null ids; an empty table
    gives an empty result. Only ``doc_id`` and ``text`` are read. The columns named in
    ``carried`` are given back with the scores, so that rows can be chosen by
    them without a join.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def work():
        def step(part):
            texts = as_texts(part.column("text"))
            scores = shared.value.text_scores(texts) if shared.value else np.zeros(len(texts))
            found = {"doc_id": part.column("doc_id"), "score": scores, "predicted": (scores >= THRESHOLD).astype(int)}
            return found | {c: part.column(c) for c in carried}

        return step

    schema = StructType.fromDDL("doc_id long, score double, predicted int")
    schema = StructType([*schema.fields, *(documents.schema[c] for c in carried)])
    return map_slices(documents.select("doc_id", "text", *(c for c in carried if c != "text")), schema, work)


def train_on_labels(documents: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fit a model on labelled documents outside the held-out quarter.

    The sample is chosen among ids and labels; only its texts are then looked up.
    """
    label = labels.select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"]).where("toxic in (0, 1)")
    texts = documents.select("doc_id", "text").where(~held_out(4, 2)).where("text is not null")
    known = texts.select("doc_id").join(label, "doc_id")
    counts = label_counts(known)
    if len(counts) < 2:
        return None
    chosen = labelled_sample(known, "toxic", "doc_id", SAMPLE_ROWS).distinct()
    return fit_in_task(texts.join(F.broadcast(chosen), "doc_id"), counts)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the documents table; a quarter of the rows are held out from training."""
    documents = read_table(spark, folder, "documents")
    model = train_on_labels(documents, read_table(spark, folder, "labels"))
    return score_toxicity(documents, model).select("doc_id", held_out(4, 2).alias("held_out"), "score", "predicted")
