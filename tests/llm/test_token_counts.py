"""Token counts against the tokenizer library itself, with a cold, a warm and a partly warm cache."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from strata.llm import token_counts
from strata.llm.jobs import token_counts as count_documents
from strata.llm.token_counts import WordCounter, count_tokens
from tests.llm.conftest import ODD_ROWS

PARTS = ["Hello", "don't", " ", "  ", "\n", " ", " ", "<|endoftext|>", "<|startoftext|>", "É", "é", "ΟΔΟΣ", "İ", "12345", "#!?", "语言", "🙂", "ﬁ", "\x00", "\x85"]


@pytest.fixture(scope="module")
def definition():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(definition):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(definition)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def made_up_texts(count, chance):
    return ["".join(chance.choices(PARTS, k=chance.randint(0, 30))) for _ in range(count)]


@pytest.mark.parametrize("remembered", [500_000, 7])
def test_words_add_up_to_the_text(definition, library, monkeypatch, remembered):
    monkeypatch.setattr(token_counts, "REMEMBERED", remembered)
    with open(definition, "rb") as file:
        counter = WordCounter(file.read())
    texts = made_up_texts(3000, random.Random(1)) + ["word " * 50_000, "x" * 20_000]
    assert [counter.count(text) for text in texts] == [library(text) for text in texts]


def test_counts_are_stored_and_only_new_texts_are_encoded(documents, definition, library, tmp_path):
    folder = str(tmp_path / "counts")
    texts = made_up_texts(60, random.Random(2))

    def check(rows):
        found = count_tokens(documents(rows).withColumn("content0", F.lit("clash")), definition, folder)
        assert found.columns == ["doc_id", "text", "lang", "source", "score", "word", "content0", "n_bytes", "n_tokens"]
        expected = [(key, text, len((text or "").encode()), library(text)) for key, text in rows]
        assert sorted([(r.doc_id, r.text, r.n_bytes, r.n_tokens) for r in found.collect()], key=repr) == sorted(expected, key=repr)

    def stored():
        spark = documents([]).sparkSession
        return sum(spark.read.parquet(f"{folder}/{version}").count() for version in os.listdir(folder))

    check([])
    check(list(enumerate(texts[:40] * 2)) + ODD_ROWS)
    first = stored()
    assert first <= len({" ".join(text.split()) for text in texts[:40]}) + 40
    check(list(enumerate(texts[:40])) + [(99, "spaced\n\n  out")])
    assert stored() == first + 1
    check([(1, "spaced out"), (2, "spaced \t out")])
    assert stored() == first + 1
    check(list(enumerate(texts)))


def test_job_over_odd_tables(spark, odd_dir, library):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    counts = [(key, len((text or "").encode()), library(text)) for key, text in docs]
    expected = sorted(((key, size, n, n > 2048) for key, size, n in counts), key=repr)
    for _ in range(2):
        assert sorted(map(tuple, count_documents(spark, odd_dir).collect()), key=repr) == expected
