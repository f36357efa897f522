"""Credentials in texts, with false positives removed by a random forest.

Patterns find candidate strings in whole texts. Each is described by its
length, its character transitions, how much of it common words cover, whether
it lies in a path, and the words beside it. The forest learns from labelled
findings which candidates are credentials.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import labelled_sample, map_slices
from quarry.session import materialize
from quarry.sources.tables import read_table

_BEGIN, _END = (rf"-----{word} [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----" for word in ("BEGIN", "END"))
_LINE_BREAK = r"(?:\s|\\[nr])+"
#: Private key blocks up to their END line; of a block that is cut off, the header and key lines that are there.
PRIVATE_KEYS = (
    rf"{_BEGIN}[^-]*(?:-(?!----)[^-]*)*{_END}",
    rf"{_BEGIN}(?:{_LINE_BREAK}[A-Za-z-]+: [^\n\\]*)*(?:{_LINE_BREAK}[0-9A-Za-z+/=]{{32,}})+(?:{_LINE_BREAK}[0-9A-Za-z+/=]+\Z)?",
)
#: Formats that are documented for keys.
KNOWN_FORMATS = (
    *PRIVATE_KEYS,
    r"AKIA[0-9A-Z]{16}",
    r"gh[pousr]_[0-9A-Za-z]{36}",
    r"xox[abprs]-[0-9A-Za-z-]{10,}",
    r"sk_live_[0-9A-Za-z]{16,}",
    r"AIza[0-9A-Za-z_-]{35}",
    r"npm_[0-9A-Za-z]{36}",
    r"(?<=[Bb]earer )(?=[^\s\d]*\d)[0-9A-Za-z._~+/-]{20,}={0,2}",
)
#: Names that credentials are assigned to.
KEY_NAMES = r"(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credential)"
#: What may follow them in a longer name, as in ``ACCESS_KEY_ID`` or ``password_prod_2``.
KEY_SUFFIXES = r"(?:[_-]?(?:id|key|value|string|prod|production|live|stag(?:e|ing)|test|dev|old|new|s|[0-9]{1,3})){0,3}"
#: Common short word parts; text made of them is prose and not a key.
WORD_PARTS = (
    "the ing ion ent and ati for her ter tha ere ate his con res ver all ons nce men ith ted ers pro thi wit are ess "
    "not ive was ect rea com eve per int est sta cti ica ist ear ain one our iti rat sch ein ich und der die que des "
    "les ment pour dans est ado ara ien del los"
).split()
#: Labelled findings per class that the forest is fitted on.
SAMPLE_ROWS = 5_000
THRESHOLD = 0.5

#: A password in an address, as in ``scheme://user:password@host``.
_IN_ADDRESS = re.compile(r"://[^\s/:@]{0,100}:(?P<value>[^\s/@]{3,200})@")
_NAMED = rf"(?i:{KEY_NAMES}{KEY_SUFFIXES})[\"']?[ \t]*[:=][ \t]*[\"']?"
_ASSIGNMENT = re.compile(rf"{_NAMED}(?!{_BEGIN})(?P<value>[^\s\"',;]{{8,}})")
_ASSIGNED = re.compile(rf"{_NAMED}$")
# A run may follow "=", but the "=" of an assignment is no padding at its end.
_RUN = re.compile(r"(?<![0-9A-Za-z+/_-])[0-9A-Za-z+/_-]{16,}(?:={1,2}(?![0-9A-Za-z+/_=-]))?")
_KNOWN = re.compile("|".join(f"(?:{p})" for p in KNOWN_FORMATS))
_PARTS = re.compile("|".join(sorted(WORD_PARTS, key=len, reverse=True)))
_NEAR = 40  # characters beside a candidate that are looked at

SCHEMA = "doc_id long, start int, end int, value string, known boolean, features array<double>"


def documented_places(text: str) -> set[tuple[int, int]]:
    """Start and end of every string in a documented format, and of every password in an address."""
    return {m.span() for m in _KNOWN.finditer(text)} | {m.span("value") for m in _IN_ADDRESS.finditer(text)}


def candidate_places(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate, in order.

    Documented formats count wherever they stand, also inside a longer
    candidate. Of the others, those that lie inside another one are left out.
    """
    known = documented_places(text)
    others = {m.span("value") for m in _ASSIGNMENT.finditer(text)}
    others |= {m.span() for m in _RUN.finditer(text) if any(map(str.isdigit, m[0]))}
    places, reached = [], 0
    for start, end in sorted(known | others, key=lambda p: (p[0], -p[1])):
        if end > reached or (start, end) in known:
            places.append((start, end))
            reached = max(reached, end)
    return places


def describe(text: str, start: int, end: int) -> list[float]:
    """Features of a candidate."""
    value = text[start:end]
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in value]
    n = len(value)
    counts = [value.count(c) / n for c in set(value)]
    before, after = text[max(start - _NEAR, 0) : start], text[end : end + _NEAR]
    near = re.findall(r"[a-z]+", before.lower())[-3:] + re.findall(r"[a-z]+", after.lower())[:2]
    return [
        math.log(n),
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / max(n - 1, 1),
        *(kinds.count(k) / n for k in "duls"),
        -sum(c * math.log2(c) for c in counts),
        sum(len(p) for p in _PARTS.findall(value.lower())) / n,
        float(value.count("/") > 1 or before.endswith(("/", "\\", "://"))),
        float(any(re.fullmatch(KEY_NAMES, w) for w in near)),
        float(_ASSIGNED.search(before) is not None),
        float(len(set(near)) / max(len(near), 1)),
    ]


def find_candidates(documents: DataFrame) -> DataFrame:
    """One row per candidate string, with its place in the text and its features."""

    def work():
        def step(part):
            found = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                known = documented_places(text or "")
                for start, end in candidate_places(text or ""):
                    found.append((doc_id, start, end, text[start:end], (start, end) in known, describe(text, start, end)))
            names = [c.split()[0] for c in SCHEMA.split(", ")]
            return dict(zip(names, map(list, zip(*found, strict=True)) if found else [[]] * len(names), strict=True))

        return step

    return map_slices(documents.select("doc_id", "text"), SCHEMA, work)


def presumed_label() -> Column:
    """Labels for findings that nobody has reviewed: known formats and varied assigned values are credentials."""
    f = F.col("features")
    varied = (f[6] > 2.8) & (f[2] > 0.1) & (f[7] < 0.4)
    return F.when(F.col("known") | ((f[10] == 1) & varied), 1).when((f[10] == 0) & (f[9] == 0), 0)


def train(findings: DataFrame, sample_rows: int = SAMPLE_ROWS) -> RandomForestClassificationModel | None:
    """Fit the forest on findings with a ``label`` of 0 or 1; none if there are none."""
    sample = labelled_sample(findings.where("label in (0, 1)"), "label", "value", sample_rows, salt="findings")
    rows = materialize(sample.select(F.col("label").cast("double"), array_to_vector("features").alias("vector")), name="findings")
    if rows.isEmpty():
        return None
    return RandomForestClassifier(
        labelCol="label", featuresCol="vector", numTrees=20, maxDepth=6, seed=17, cacheNodeIds=False
    ).fit(rows)


def judge(findings: DataFrame, model: RandomForestClassificationModel | None) -> DataFrame:
    """Add ``score`` and ``secret``. Documented formats are always credentials; the model decides on the others."""
    if model is None:
        scored = findings.withColumn("score", F.col("known").cast("double"))
    elif model.numClasses < 2:
        scored = findings.withColumn("score", F.lit(0.0))
    else:
        vectors = findings.withColumn("vector", array_to_vector("features"))
        scored = model.transform(vectors).withColumn("score", vector_to_array("probability")[1])
    secret = F.col("known") | (F.col("score") >= THRESHOLD)
    return scored.select("doc_id", "start", "end", "value", "score", secret.alias("secret"))


def scan_secrets(documents: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Candidates of all documents with the forest's verdict.

    ``labelled`` are reviewed findings in the form of :func:`find_candidates`
    with a ``label``. Without them, labels are presumed from documented formats
    and assignments in ``documents``. ``start`` and ``end`` count characters.
    Null and empty texts have no findings, repeated rows have theirs each, and
    an empty table gives an empty result. Only ``doc_id`` and ``text`` are read.
    """
    findings = materialize(find_candidates(documents), name="candidates")
    model = train(findings.withColumn("label", presumed_label()) if labelled is None else labelled)
    return judge(findings, model)


def redact(documents: DataFrame, findings: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace all credentials found in ``text``; other columns stay as they are."""
    values = findings.where("secret").groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("value").alias("_values"))
    # Written first, so that Spark knows the size: few credentials are sent to the texts, and the texts stay in place.
    values = materialize(values, name="secrets")
    # Longest first, so that no credential is left in part because a shorter one lies inside it.
    ordered = F.array_sort("_values", lambda a, b: F.length(b) - F.length(a))
    hidden = F.aggregate(ordered, F.col("text"), lambda text, v: F.replace(text, v, F.lit(mask)))
    joined = documents.join(values, documents["doc_id"] == values["_id"], "left")
    changed = joined.withColumn("text", F.when(F.col("_values").isNull(), F.col("text")).otherwise(hidden))
    return changed.select(*documents.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credential candidates of the documents table with their verdicts."""
    return scan_secrets(read_table(spark, folder, "documents"))
