"""Piece encoding against the sentencepiece library, id by id."""

import os
import random

import pytest
import sentencepiece

from quarry.llm import piece_encoding

# Invented texts, deliberately odd.
PARTS = [" ", "  ", "\n", "\t", "word", "'s", "é", "1", "!", "</s>", "<0x0A>", "▁", "世", "🎉", "\r", "}", "ing", "the", "\x00", "ﬁ", "aaaa"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_match_the_library(path):
    vocabulary = piece_encoding.load_vocabulary(path)
    encoder, library = piece_encoding.Encoder(vocabulary), sentencepiece.SentencePieceProcessor(model_file=path)
    r = random.Random(1)
    texts = ["", "x" * 50_000, " " * 5_000, *("".join(r.choices(PARTS, k=r.randint(0, 25))) for _ in range(3_000))]
    for text, own in zip(texts, encoder.encode(texts), strict=True):
        ids = library.encode(text, add_eos=True)
        assert own.tolist() == ids
        assert piece_encoding.decode(ids, vocabulary) == library.decode(ids)
    for _ in range(3_000):
        ids = [r.choice([r.randrange(32_000), r.randrange(262)]) for _ in range(r.randint(0, 8))]
        assert piece_encoding.decode(ids, vocabulary) == library.decode(ids)


def test_every_row_comes_back(spark, path):
    vocabulary = piece_encoding.load_vocabulary(path)
    rows = [(1, None, "x"), (1, None, "x"), (None, "no id", "x"), (2, "", "x"), (3, "many words\n" * 30_000, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = piece_encoding.decode_ids(piece_encoding.encode_texts(df, vocabulary), vocabulary).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in got) == sorted((str(i), t or "") for i, t, _ in rows)
    assert piece_encoding.encode_texts(df.limit(0), vocabulary).count() == 0
