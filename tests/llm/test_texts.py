"""Exact text operators: tokens, licences, quality counts and benchmark leaks."""

from __future__ import annotations

import re
from array import array
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from strata.llm import byte_bpe
from strata.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_ids, default_ranks, encode_texts
from strata.llm.decontamination import find_leaks, without_leaks
from strata.llm.license_scan import PHRASES, WORD, scan_licenses, summarise_licenses
from strata.llm.quality_rules import measure_quality
from strata.llm.text import text_slices
from tests.llm.conftest import ODD_ROWS

HARD = ["", " ", "\n\n a  b\t", "it's we'll 'S", "ab" * 3000, "ñandú ½²٣ 文字🙂", "<|endoftext|> x", " a\x1cb\x85c\n\nd \n"]


@pytest.fixture(scope="module")
def ranks():
    return default_ranks()


def test_tokens_are_those_of_the_library(ranks):
    wanted = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = ByteBpe(ranks)
    for text in HARD:
        ids = encoder.encode(text)
        assert list(array("I", ids)) == wanted.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_encoding_a_column_and_back(spark, documents, ranks):
    docs = documents([*enumerate(HARD), (99, None)])
    ids = docs.select("text", encode_texts(spark, F.col("text"), ranks).alias("ids"))
    for row in ids.select("text", decode_ids(spark, F.col("ids"), ranks).alias("back")).collect():
        assert row.back == (row.text or "").encode()


def test_long_texts_are_encoded_in_small_batches(spark, ranks):
    encode_texts(spark, F.lit(""), ranks)
    texts = spark.range(0, 2000, numPartitions=1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long")
    assert 0 < sizes.agg(F.max("size")).first()[0] < 5_000_000


def test_other_readers_free_what_an_encoder_remembers(ranks):
    encoder = byte_bpe._encoder("key", ranks, SPLIT_PATTERN)
    assert byte_bpe._encoder("key", ranks, SPLIT_PATTERN) is encoder
    list(text_slices(pa.array(["some words"])))
    assert byte_bpe._encoder("key", ranks, SPLIT_PATTERN) is not encoder


def test_licence_phrases_at_every_place(documents):
    filler = "word " * 70
    rows = [(1, f"MIT License {filler}mit-license, Apache license"), (2, "license mit"), (3, f"{filler} CC BY-NC"), *ODD_ROWS]
    rows.append((4, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"))
    found = summarise_licenses(scan_licenses(documents(rows))).collect()
    assert len(found) == len(rows)
    for row in found:
        words = re.findall(WORD, (dict(rows)[row.doc_id] or "").lower())
        places = [i for t in PHRASES for i in range(len(words)) if words[i : i + len(t.words)] == t.words]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(places, default=None), max(places, default=None))
    labels = {row.doc_id: (row.base_labels, row.labels) for row in found}
    assert labels[1] == ("apache,mit", "apache,mit") and labels[2] == ("", "") and labels[4] == ("", "mit")


def test_quality_counts(documents, letters):
    rows = list(enumerate(letters(40, 90))) + ODD_ROWS + [(800, "a b\n\na b\n a b\n#|\n\n"), (801, "spam " * 60)]
    found = measure_quality(documents(rows)).collect()
    assert len(found) == len(rows)
    for row in found:
        text = dict(rows)[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in (i, i + 1, i + 2)}
        lines = [line for line in text.split("\n") if line.strip()]
        wanted = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == wanted
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words)) and not (row.base_failed and row.kept)


def test_leaks_with_other_values(documents, spark):
    # Made-up questions: the first text changes all values consistently, the second does not.
    ask = "a train from {} leaves with {} people and after {} hours {} more people join, how many are on the train near {}?"
    items = spark.createDataFrame([(1, ask.format("Paris", 40, 3, 40, "Paris")), (2, None), (3, "short")], "item_id long, text string")
    docs = documents(
        [
            (1, "Exercise: " + ask.format("Rome", 25, 7, 25, "Rome")),
            (2, "Exercise: " + ask.format("Rome", 25, 7, 26, "Oslo")),
            (3, "Copied. " + ask.format("Paris", 40, 3, 40, "Paris")),
            *ODD_ROWS,
        ]
    )
    leaks = find_leaks(docs, items)
    assert {(row.doc_id, row.item_id) for row in leaks.collect()} == {(1, 1), (3, 1)}
    left = without_leaks(docs, leaks)
    assert left.columns == docs.columns and left.count() == docs.count() - 2
    assert find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_of_several_variants(documents, spark):
    # A made-up question. The texts hold two variants, one with values that became equal, and two with words put in.
    ask = "a shop sells {0} red pens and {1} blue pens{2} each day, are {0} red or {1} blue pens more after {0} days?"
    items = spark.createDataFrame([(1, ask.format(3, 5, ""))], "item_id long, text string")
    more = " to the many people who came by"
    docs = documents(
        [
            (1, f"First: {ask.format(4, 9, '')} Second: {ask.format(6, 2, '')}"),
            (2, ask.format(4, 4, "")),
            (3, f"First: {ask.format(4, 9, more)} Second: {ask.format(6, 2, more)}"),
            (4, "a shop sells nothing"),
        ]
    )
    found = find_leaks(docs, items).collect()
    assert sorted(row.doc_id for row in found) == [1, 2, 3]


def test_leaks_with_other_names_at_the_start_of_sentences(documents, spark):
    # A made-up question. Names in the last text are not changed consistently.
    ask = "{0} has {2} apples. {1} gives {0} {3} more. How many apples does {4} have?"
    items = spark.createDataFrame([(1, ask.format("Tom", "Ann", 3, 4, "Tom"))], "item_id long, text string")
    docs = documents(
        [
            (1, ask.format("Bob", "Sue", 5, 9, "Bob")),
            (2, ask.format("Bob Hill", "Sue", 5, 9, "Bob Hill")),
            (3, ask.format("Tom", "Ann", 3, 4, "Tom")),
            (4, ask.format("Bob", "Sue", 5, 9, "Kim")),
        ]
    )
    assert sorted(row.doc_id for row in find_leaks(docs, items).collect()) == [1, 2, 3]
