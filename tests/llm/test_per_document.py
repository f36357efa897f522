"""Operators that give one row per document, on small invented texts."""

import base64
import os
import random
import re

import numpy as np
import pytest

from quarry.llm import language_id, license_scan, quality_classifier, quality_rules, recurrent, token_counts, toxicity

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, labels string"
LONG = "many words here " * 20_000
# Invented texts, some deliberately odd.
TEXTS = [None, "", " ", "\n\n", "a", "Released under the MIT License.", "under the\nMIT license, cc BY-nc 4.0", LONG, LONG]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None, None, None, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", "s", "en", 5, "x"), (4, "a", "s", "en", 1, "x")], SCHEMA)


def test_token_counts_match_the_library(spark, odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), token_counts.PieceCounter(open(path, encoding="utf-8").read())
    r = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "word", "'s", "é", "1", "!", "<|endoftext|>", " ", "\x1c", "世", "🎉"]
    texts = ["".join(r.choices(parts, k=r.randint(0, 30))) for _ in range(3000)]
    assert own.count(texts) == [len(e) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert token_counts.count_tokens(odd, path).count() == odd.count()


def test_license_phrases_and_notices(odd):
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(odd.where("doc_id is not null")).collect()}
    assert (got[0]["n_words"], got[0]["labels"], got[0]["first_word"]) == (0, "", None)
    assert (got[5]["labels"], got[5]["first_word"], got[5]["score"]) == ("mit", 1, 1.0)
    assert (got[6]["n_base"], got[6]["base_labels"], got[6]["last_word"]) == (2, "cc-by-nc,mit", 4)
    assert got[7]["n_words"] == 60_000


def test_similar_notice_without_a_phrase(spark):
    text = "filler " * 200 + "licensed UNDER the GNU general public license version 3 " + "filler " * 200
    df = spark.createDataFrame([(1, text), (2, "the public version of a general license")], "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in license_scan.scan_licenses(df).collect()}
    assert got == {1: "gpl-3", 2: ""}


def test_creative_commons_notices_are_told_apart(spark):
    notice = "Licensed under a Creative Commons Attribution{} International License"
    kinds = {" 4.0": "cc-by", "-NonCommercial 4.0": "cc-by-nc", "-ShareAlike 4.0": "cc-by-sa", "-NonCommercial 3.0": ""}
    rows = [(i, notice.format(k)) for i, k in enumerate(kinds)]
    both = f"{notice.format(' 4.0')}, pictures {notice.format('-Non-Commercial 4.0')}"
    df = spark.createDataFrame([*rows, (4, both)], "doc_id long, text string")
    got = license_scan.scan_licenses(df).orderBy("doc_id").collect()
    assert [r["labels"] for r in got] == [*kinds.values(), "cc-by,cc-by-nc"]


def test_repeated_words_match_their_definition():
    r = random.Random(2)
    for _ in range(200):
        words = [b"%d" % r.randint(0, 3) for _ in range(r.randint(0, 30))]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert quality_rules.repeated_words(words) == len(covered)


def test_compression_rejects_repetition(spark, odd):
    r = random.Random(4)
    prose = " ".join("".join(r.choices("etaoinshrdlu", k=r.randint(2, 8))) for _ in range(400))
    line = " ".join(f"w{i}" for i in range(60))
    df = spark.createDataFrame([(1, prose), (2, "\n".join([line] * 100))], "doc_id long, text string")
    assert {r["doc_id"]: r["kept"] for r in quality_rules.apply_quality_rules(df).collect()} == {1: True, 2: False}
    assert quality_rules.apply_quality_rules(odd).where("kept").count() == 0


def test_encoded_text_is_rejected(spark):
    # Random bytes as line-wrapped base64, made up for the test.
    r = random.Random(8)
    rows = [(n, base64.encodebytes(r.randbytes(n)).decode()) for n in (3_000, 12_000, 60_000)]
    got = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["base_failed"], r["kept"]) for r in got] == [(False, False)] * 3


def test_languages_are_told_apart(spark, odd):
    r = random.Random(5)
    parts = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ein", "ver"]}

    def text(lang):
        return " ".join("".join(r.choices(parts[lang], k=3)) for _ in range(30))

    rows = [(i, text(g), g) for i, g in enumerate(["aa", "bb"] * 60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(df.where("doc_id < 80"))
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(df.where("doc_id >= 80"), model).collect()}
    assert all(got[i] == g for i, _, g in rows[80:])
    assert language_id.identify_languages(odd, model).where("lang_pred = 'und'").count() == 4
    assert language_id.train(df.limit(0)).predict("text") == ("und", 0.0)


def test_network_gradients_match_differences():
    r = np.random.default_rng(1)
    p = {k: v.astype(np.float64) for k, v in recurrent.new_parameters(4).items()}
    vectors, windows = r.normal(size=(6, 4)), r.integers(0, 6, size=(3, 5))
    real = np.arange(5) < np.array([[5], [3], [4]])
    g = recurrent.gradients(p, vectors, windows, real, lambda s: np.ones(len(s)))
    for name in ("input", "state", "attention", "out"):
        at = tuple(0 for _ in p[name].shape)
        p[name][at] += 1e-2
        up = recurrent.run(p, recurrent.project(p, vectors), windows, real).sum()
        p[name][at] -= 2e-2
        down = recurrent.run(p, recurrent.project(p, vectors), windows, real).sum()
        p[name][at] += 1e-2
        assert abs((up - down) / 2e-2 - g[name][at]) < 2e-3


def test_toxic_words_raise_the_score(spark, odd):
    r = random.Random(6)
    clean = [f"word{i}" for i in range(300)]

    def text(toxic):
        # "zonk" and "blarg" stand for insults in this invented language.
        words = r.choices(clean, k=r.randint(30, 200))
        return " ".join(w if not toxic or r.random() > 0.05 else r.choice(["zonk", "blarg"]) for w in words + ["end"])

    rows = [(i, text(i % 3 == 0) + " zonk" * (i % 3 == 0), int(i % 3 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(df.where("doc_id < 300"))
    got = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(df.where("doc_id >= 300"), model).collect()}
    assert np.mean([got[i] == t for i, _, t in rows[300:]]) > 0.9
    assert toxicity.score_toxicity(odd, model).where("score between 0 and 1").count() == odd.count()
    assert toxicity.train(df.limit(0)) is None


def test_views_teach_each_other(odd):
    r = np.random.default_rng(7)
    truth = r.integers(0, 2, 2000)
    text = truth[:, None] + r.normal(size=(2000, 3)) * 0.6
    metadata = truth[:, None] + r.normal(size=(2000, 2)) * 0.6
    label = np.where(np.arange(2000) < 60, truth, -1)
    model = quality_classifier.co_train(text, metadata, label)
    assert ((model.score(text, metadata) > 0.5) == truth)[60:].mean() > 0.93
    assert quality_classifier.classify_quality(odd, None).where("keep").count() == odd.count()


def test_empty_tables(spark, odd):
    none = odd.limit(0)
    assert license_scan.scan_licenses(none).count() == 0
    assert quality_rules.apply_quality_rules(none).count() == 0
    assert re.match("doc_id", toxicity.score_toxicity(none, None).columns[0])


def test_prose_of_every_length_is_kept():
    # Invented prose; every length around whole chunks counts.
    import zstandard

    r = random.Random(10)
    words = ["".join(r.choices("etaoinshrdlu", k=r.randint(2, 8))) for _ in range(500)]
    prose = " ".join(r.choices(words, k=3_000))
    compress = zstandard.ZstdCompressor(level=3).compress
    kept = 6  # place of the verdict among the figures
    assert all(quality_rules.measure(prose[:n], compress)[kept] for n in [*range(4_000, 4_300, 7), *range(8_000, 13_000, 97)])


def test_very_long_blanks_are_counted():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), token_counts.PieceCounter(open(path, encoding="utf-8").read())
    texts = ["a" + " " * 30_000 + "b", " " * 20_000, "a\n" + "\n" * 20_000 + "b", "x " + "\t " * 9_000 + "y" + " " * 12_000]
    assert own.count(texts) == [len(e) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert own.count(["a" + " " * 2_000_000 + "b"]) == [2_000_001]


def test_texts_without_words_score_alike(spark):
    r = random.Random(12)
    rows = [(i, " ".join(r.choices(["zonk", "blarg"] if i % 2 else ["mild", "calm"], k=80)), i % 2) for i in range(120)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    alone = model.text_scores(toxicity._as_texts([""]))[0]
    assert {alone} == {model.text_scores(toxicity._as_texts(["", t]))[0] for _, t, _ in rows}


def test_scattered_words_are_no_notice(spark):
    # Made-up sentences; the first has all words of the short MIT notice, far apart.
    texts = [
        "A team at MIT released photos of the bridge, taken from under the road, before the driver lost his license.",
        "word " * 33 + "Released under the MIT License. " + "word " * 40,
        "word " * 9 + "It is licensed under the GNU General Public License, version 3, as you know.",
        "some text " * 31 + license_scan.NOTICES[1][1] + " more text" * 20,
        *("filler " * n + license_scan.NOTICES[2][1] for n in range(15)),
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = {r["doc_id"]: r["labels"] for r in license_scan.scan_licenses(rows).collect()}
    assert [labels[i] for i in range(len(texts))] == ["", "mit", "gpl-3", "mit", *["apache-2"] * 15]
