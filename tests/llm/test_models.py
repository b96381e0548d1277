"""Fitted models on held-out or hand-made texts."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import lm_score
from strata.llm.language_id import fit_language_model, fit_svm, predict_language
from strata.llm.lm_score import score_texts
from strata.llm.toxicity import fit_on_texts, fit_toxicity, maximal_segments, toxic_passages
from strata.llm.url_filter import ALLOW, BLOCK, judge_urls
from tests.llm.conftest import ODD_ROWS


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_language_model(docs.where(~held_out))
    right = docs.where(held_out).select((predict_language(F.col("text"), model)["lang"] == F.col("lang")).alias("right"))
    assert right.agg(F.avg(F.col("right").cast("double"))).first()[0] > 0.97


def test_texts_without_letters_have_no_language(documents):
    model = fit_language_model(documents([(1, "some words"), (2, "other words")]))
    found = documents([(1, None), (2, ""), (3, "12 !?"), (4, "words")]).select("doc_id", predict_language(F.col("text"), model).alias("l"))
    assert {r.doc_id: r.l.lang for r in found.collect()} == {1: "und", 2: "und", 3: "und", 4: "en"}
    assert fit_language_model(documents([])).families is None


def test_a_fit_holds_no_second_copy_of_its_rows():
    rows = np.random.default_rng(1).random((4000, 500), dtype=np.float32)
    positive = rows[:, 0] > rows[:, 1]
    tracemalloc.start()
    weights = fit_svm(rows, positive)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < rows.nbytes
    assert ((rows @ weights[:-1] + weights[-1] > 0) == positive).mean() > 0.95


def test_segments_cannot_be_made_better():
    assert maximal_segments([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5]) == [(0, 1, 4), (2, 3, 3), (4, 11, 7)]
    assert maximal_segments([-1, -2]) == []


def test_toxic_words_are_learned():
    # The insults and the filler are made up for the test.
    filler = [chr(97 + i % 26) + "word" for i in range(120)]
    clean = [" ".join(filler[i:]) for i in range(90)]
    model = fit_on_texts(clean + [f"{text} zonk blarg zonk" for text in clean], [i >= 90 for i in range(180)])
    score = lambda text: model.probability(model.passages(text)[0])
    assert score("aword bword you zonk blarg zonk") > 0.5 > 0.3 > score("aword bword cword") and score("") < 0.3


def test_toxicity_without_labels(documents, spark):
    model = fit_toxicity(documents(ODD_ROWS), spark.createDataFrame([], "doc_id long, toxic int"))
    found = documents(ODD_ROWS).select(toxic_passages(F.col("text"), model).alias("t")).collect()
    assert len(found) == len(ODD_ROWS) and all(row.t.score < 0.3 and not row.t.passages for row in found)


def test_base_scores_are_smoothed_counts(documents, letters):
    rows = list(enumerate(letters(60, 30))) + [(900, None), (901, ""), (902, "Unseen WORDS a"), (902, "Unseen WORDS a")]
    training = rows[:50]
    tokens = lambda text: (text or "").encode().lower().split() + [b" end"]
    counts = Counter(token for _, text in training for token in tokens(text))
    total = sum(counts.values())
    found = {row.doc_id: row for row in score_texts(documents(rows), documents(training)).collect()}
    assert len(found) == len(dict(rows))
    for key, text in rows:
        wanted = sum(math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens(text))
        row = found[key]
        assert (row.n_tokens, row.n_known) == (len(tokens(text)), sum(token in counts for token in tokens(text)))
        assert math.isclose(row.base_score, wanted, rel_tol=1e-9) and row.score <= 0


@pytest.mark.parametrize("share", [1e-6, 0.02, 2.0])
def test_scores_use_every_pair_of_words(documents, letters, monkeypatch, share):
    monkeypatch.setattr(lm_score, "KNOWN_SHARE", share)
    monkeypatch.setattr(lm_score, "ARC_SHARE", share)
    rows = list(enumerate(letters(60, 30, "abfghijk"))) + [(900, None), (902, "Unseen WORDS a b"), (902, "Unseen WORDS a b")]
    training = rows[:50] + [(70, "seen once only")]
    tokens = lambda text: (text or "").lower().split() + [" end"]
    counts = Counter(token for _, text in training for token in tokens(text))
    pairs = Counter(pair for _, text in training for pair in zip(tokens(text), tokens(text)[1:]))
    size = sum(counts.values()) + len(counts) + 1
    root = lambda word: (counts[word] + 1) / size

    def chance(before, word):
        after = [pair[1] for pair in pairs if pair[0] == before]
        if not after:
            return root(word)
        if word in after:
            return (pairs[before, word] - 0.5) / counts[before]
        return 0.5 * len(after) / counts[before] / (1 - sum(map(root, after))) * root(word)

    rows.append((70, "seen once only"))
    for row in score_texts(documents(rows), documents(training)).collect():
        words = tokens(dict(rows)[row.doc_id])
        wanted = sum(math.log10(chance(*pair)) for pair in zip([None, *words], words))
        assert math.isclose(row.score, wanted, rel_tol=1e-9)


def test_rules_and_model_judge_urls(spark):
    urls = [
        (1, "https://A.Example.ORG/en/2?x"), (2, "http://example.org/es/1"), (3, "http://b.com/de/1"), (4, "http://b.com/fr/#a"),
        (5, "http://notexample.org/es/1"), (6, "http://x.net/de/4"), (7, "http://x.org"), (8, None), (9, "no url"), (9, "no url"),
    ]
    found = judge_urls(spark.createDataFrame(urls, "page_id long, url string")).collect()
    rules = {row.page_id: (row.host, row.path, row.rule) for row in found}
    assert len(found) == 10 and {row.verdict for row in found} == {ALLOW, BLOCK}
    assert rules[1] == ("a.example.org", "/en/2", "org/") and rules[2][2] == "example.org/es/" and rules[3][2] == "com/de/"
    assert rules[4] == ("b.com", "/fr/", "com/fr/") and rules[5][2] == "org/" and rules[7] == ("x.org", "", None)
    assert rules[6][2] is None and rules[8] == rules[9] == ("", "", None)
