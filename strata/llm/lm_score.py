"""Scoring texts with a backoff language model learned from the corpus.

The model is a weighted automaton. Its states are the words of the corpus and a
root for the begin of a text and for unknown words. A state has an arc for every
word that follows it anywhere, and a failure arc to the root, whose arcs are all
words. A text is read once from left to right; every word takes the state's own
arc, or fails to the root first, and the log-probabilities of the arcs add up.

All arcs grow with the corpus and stay a distributed table. Only words and arcs
above a fixed share of all tokens also travel to the tasks, whose number that
share bounds. The other words and pairs of each text are joined with the table.
So that each is looked up alone, a text first fails before every word, and an arc
holds what its probability gains over that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored, written
from strata.llm.text import mix, split_words, text_slices

#: Stands for the end of a text, which counts as a token, and for the root as a state.
END = np.int64(-1)

#: Shares of all training tokens. At most 1 / share words can reach one, so these
#: bound the words and arcs sent to every task: a million each at most.
KNOWN_SHARE = 1e-6
ARC_SHARE = 1e-6

DISCOUNT = 0.5


def tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of token hashes with an end after each text, and the texts' bounds in them."""
    for first, data, bounds in text_slices(texts):
        words = split_words(data, bounds, lower=True)
        count = len(bounds) - 1
        yield first, np.insert(words.hashes.view(np.int64), words.first[1:], END), words.first + np.arange(count + 1)


@dataclass
class Automaton:
    """The part of the model that every task holds; words and arcs are sorted.

    ``base`` is a word's log-probability at the root, ``score`` has its failure added.
    """

    words: np.ndarray
    base: np.ndarray
    score: np.ndarray
    arcs: np.ndarray
    gains: np.ndarray


def find(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Positions in a sorted array that ends with a sentinel; -1 where a value is missing."""
    place = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[place] == values, place, -1)


def arc_codes(states: np.ndarray, places: np.ndarray) -> np.ndarray:
    """One number for a state and the word that follows; -1 where either is unknown."""
    return np.where((states >= 0) & (places >= 0), (states << 32) | np.maximum(places, 0), -1)


def _previous(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The token before each one; the root before a text's first."""
    before = np.concatenate([[END], tokens[:-1]])
    before[bounds[:-1]] = END
    return before


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, found, _ in tokens(batch.column(0)):
            words, counts = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "count"])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, found, bounds in tokens(batch.column(0)):
            before = _previous(found, bounds)
            inside = before != END
            before, found = before[inside], found[inside]
            pairs = mix(before.view(np.uint64)) + found.view(np.uint64)
            _, first, counts = np.unique(pairs, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(before[first]), pa.array(found[first]), pa.array(counts)], ["before", "word", "count"]
            )


def _sorted(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Sort by the keys and end them with a sentinel, as ``find`` needs."""
    order = np.argsort(keys)
    return [np.append(keys[order], np.iinfo(np.int64).max), *(np.append(part[order], 0.0) for part in values)]


def fit_automaton(texts: DataFrame) -> tuple[Automaton, DataFrame, int, int]:
    """Learn from the column ``text``.

    Returns the part for every task, the table of all arcs (those of the root are
    the words, with ``before`` as ``END``), and the numbers of tokens and of words.
    """
    texts = texts.select("text")
    counts = stored(
        texts.mapInArrow(_count_words, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))
    )
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    chance = lambda count: (F.col(count) + 1) / F.lit(float(total + distinct + 1))
    pairs = texts.mapInArrow(_count_pairs, "before long, word long, count long")
    pairs = pairs.groupBy("before", "word").agg(F.sum("count").alias("count"))
    pairs = written(pairs.join(counts.withColumnRenamed("count", "word_count"), "word"))

    # What the discount takes from a state's arcs goes to the words that it has no arc for.
    states = pairs.groupBy("before").agg(
        F.sum("count").alias("seen"), F.count("*").alias("arcs"), F.sum(chance("word_count")).alias("covered")
    )
    failure = F.log10(DISCOUNT * F.col("arcs") / F.col("seen") / F.greatest(1 - F.col("covered"), F.lit(1e-12)))
    states = stored(states.select("before", "seen", failure.alias("failure")))
    words = counts.join(states.withColumnRenamed("before", "word"), "word", "left").select(
        F.lit(int(END)).alias("before"),
        "word",
        "count",
        F.log10(chance("count")).alias("base"),
        (F.log10(chance("count")) + F.coalesce("failure", F.lit(0.0))).alias("score"),
    )
    gain = F.log10((F.col("count") - DISCOUNT) / F.col("seen")) - F.col("failure") - F.log10(chance("word_count"))
    follows = pairs.join(states, "before").select("before", "word", "count", F.lit(0.0).alias("base"), gain.alias("score"))

    # At most 1 / share words, or pairs of words, have that share of all tokens.
    known = words.where(F.col("count") >= KNOWN_SHARE * total).toArrow()
    known = _sorted(*(known[name].to_numpy() for name in ("word", "base", "score")))
    often = follows.where(F.col("count") >= ARC_SHARE * total).toArrow()
    codes = arc_codes(*(find(known[0], often[name].to_numpy()) for name in ("before", "word")))
    model = Automaton(*known, *_sorted(codes[codes >= 0], often["score"].to_numpy()[codes >= 0]))
    return model, words.union(follows).drop("count"), total, distinct


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score each whole ``text`` of ``docs`` with a model learned from ``training``.

    Returns ``doc_id``, the training size ``train_tokens``, and for the text's
    tokens, its end included: how many there are (``n_tokens``), how many the
    training texts hold (``n_known``), their log10 probability under smoothed
    word counts alone (``base_score``) and under the model (``score``).

    Null is the empty text. Rows equal in ``doc_id`` and ``text`` are one
    document; without training texts every token is unknown.
    """
    model, arcs, total, distinct = fit_automaton(training)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = ["doc_id", "copy", "before", "word", "times", "sums"]
    sums = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64())])

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            ids, copies = batch.column(0), batch.column(1)
            for first, found, bounds in tokens(batch.column(2)):
                count = len(bounds) - 1
                text = np.repeat(np.arange(count), np.diff(bounds))
                place = find(model.words, found)
                before = _previous(found, bounds)
                arc = find(model.arcs, arc_codes(find(model.words, before), place))
                base = np.where(place >= 0, model.base[place], 0)
                score = np.where(place >= 0, model.score[place], 0) + np.where(arc >= 0, model.gains[arc], 0)
                sum_of = [np.bincount(text, x, count) for x in (place >= 0, base, score)]
                whole = pa.StructArray.from_arrays(
                    [pa.array(np.diff(bounds)), pa.array(sum_of[0].astype(np.int64)), *map(pa.array, sum_of[1:])],
                    fields=list(sums),
                )
                rare, pair = np.flatnonzero(place < 0), np.flatnonzero((arc < 0) & (before != END))
                asked = np.concatenate([rare, pair])
                own = np.concatenate([np.arange(count), text[asked]]) + first
                # A text's own row carries its sums, and a word that spreads such rows evenly.
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(own)),
                        copies.take(pa.array(own)),
                        pa.array(np.concatenate([np.full(count + len(rare), END), before[pair]])),
                        pa.concat_arrays([copies.slice(first, count), pa.array(found[asked])]),
                        pa.array(np.repeat([0, 1], [count, len(asked)]).astype(np.int32)),
                        pa.concat_arrays([whole, pa.nulls(len(asked), sums)]),
                    ],
                    fields,
                )

    rows = docs.select("doc_id", F.xxhash64("text").alias("copy"), "text").mapInArrow(
        traverse,
        "doc_id long, copy long, before long, word long, times int, "
        "sums struct<n_tokens:long,n_known:long,base:double,score:double>",
    )
    # A word that the training texts lack has the root's least probability; a pair that they lack gains nothing.
    at_root = F.col("before") == int(END)
    missing = F.when(at_root, -math.log10(total + distinct + 1)).otherwise(0.0)
    joined = lambda column: F.sum(F.col("times") * F.coalesce(F.col(column), missing))
    known = F.sum(F.col("times") * (at_root & F.col("base").isNotNull()).cast("long"))
    copies = F.sum(1 - F.col("times"))
    return (
        rows.join(arcs, ["before", "word"], "left")
        .groupBy("doc_id", "copy")
        .agg(
            F.max("sums.n_tokens").alias("n_tokens"),
            (F.max("sums.n_known") + known / copies).cast("long").alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.max("sums.base") + joined("base") / copies).alias("base_score"),
            (F.max("sums.score") + joined("score") / copies).alias("score"),
        )
        .drop("copy")
    )
