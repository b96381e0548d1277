"""Quality rules from counts and from the distance to ordinary language.

Counts of words, symbols and repetition reject hopeless texts. For the others,
the shares of character classes and of common words are compared with those of
each language in the corpus; a text that is far from all of them by
Jensen-Shannon distance is tables, markup or noise rather than prose.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.expressions import let, strings
from strata.llm.storage import stored

#: Some of the commonest words of each language.
COMMON_WORDS = {
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"),
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "on"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "se", "del", "las"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une"),
}

SPACE = r" \t-\r"
CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{N}", "stop": r"[.,;:'\"()?\-]", "symbol": r"[^\p{L}\p{N}.,;:'\"()?\- \t-\r]"}


@dataclass(frozen=True)
class QualityRules:
    """Limits; the distances lie between 0 and 1."""

    min_words: int = 50
    repeated_percent: int = 50
    symbols: str = "#*$%&|<>"
    class_distance: float = 0.27
    #: As a part of the distance of a text that has no common word at all.
    word_distance: float = 0.98
    #: Shorter texts have too few words for a comparison of shares.
    compared_words: int = 50


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of three words that the text holds twice or more."""

    def triples(words: Column) -> Column:
        runs = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3))
        key = lambda at: F.xxhash64(F.get(words, at), F.get(words, at + 1), F.get(words, at + 2))
        return F.sort_array(F.transform(runs, lambda at: F.struct(key(at).alias("key"), at.alias("at"))))

    def repeated(runs: Column) -> Column:
        same = lambda run, other: F.coalesce(F.get(runs, other)["key"] == run["key"], F.lit(False))
        return F.filter(runs, lambda run, at: same(run, at + 1) | (same(run, F.greatest(at - 1, F.lit(0))) & (at > 0)))

    covered = F.flatten(
        F.transform(let(let(words, triples), repeated), lambda run: F.array(run["at"], run["at"] + 1, run["at"] + 2))
    )
    return F.coalesce(F.size(F.array_distinct(covered)), F.lit(0))


def repeated_lines(text: Column) -> Column:
    """How many lines with a word are equal to an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{SPACE}]"))
    return let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def divergence(left: Column, right: list[float]) -> Column:
    """Jensen-Shannon distance, in bits, between an array of shares and fixed ones."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(left, F.array(*map(F.lit, right)), lambda a, b: part(a, b) + part(b, a))
    total = F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _distance_of_none(rest: float) -> float:
    """The distance between a text without common words and one whose other words have the share ``rest``."""
    shared = math.log2(2 / (1 + rest)) + (rest * math.log2(2 * rest / (1 + rest)) if rest > 0 else 0)
    return math.sqrt((1 - rest + shared) / 2)


def _shares(counts: Column, rest: Column) -> Column:
    """An array's counts, and what they leave of ``rest``, as shares of ``rest``."""
    held = F.aggregate(counts, F.lit(0), lambda total, count: total + count)
    return F.transform(F.concat(counts, F.array((rest - held).cast("int"))), lambda count: count / F.greatest(rest, F.lit(1)))


def measure_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Judge each whole ``text``; one row for each row of ``docs``.

    Returns ``doc_id``, the counts ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``, the distances ``class_distance`` and
    ``word_distance`` to the nearest language, and the verdicts ``base_failed``
    and ``kept``. References are the shares of all texts of a ``lang`` that pass
    the counts. Null texts are empty and fail; rows without ``lang`` are judged
    but not learned from; where there is no reference, the distances are 0.
    """
    common = sorted({word for words in COMMON_WORDS.values() for word in words})
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split("text", f"[{SPACE}]+", -1), "")
    read = docs.select("doc_id", "lang", text.alias("text")).select("*", words.alias("words"))
    frequent = F.filter(F.col("words"), lambda word: F.array_contains(strings(common), word))
    by_word = let(frequent, lambda held: F.array(*(F.size(held) - F.size(F.array_remove(held, word)) for word in common)))
    counted = read.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(f"[{rules.symbols}]")).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.array(*(F.regexp_count("text", F.lit(kind)) for kind in CLASSES.values())).alias("classes"),
        by_word.alias("common"),
    )
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.repeated_percent * F.col("n_words")
    )
    counted = stored(counted.withColumn("base_failed", failed))

    total = lambda name, size: F.array(*(F.sum(F.get(name, F.lit(at))).cast("double") for at in range(size)))
    references = (
        counted.where("lang is not null and not base_failed")
        .groupBy("lang")
        .agg(
            total("classes", len(CLASSES)).alias("classes"),
            total("common", len(common)).alias("common"),
            F.sum("word_chars").alias("word_chars"),
            F.sum("n_words").alias("n_words"),
        )
        .collect()
    )

    def nearest(counts: str, rest: str, relative: bool = False) -> Column:
        found = [F.lit(None).cast("double"), F.lit(None).cast("double")]
        for row in references:
            fixed = [count / max(row[rest], 1) for count in row[counts]]
            other = max(0.0, 1 - sum(fixed))
            unit = _distance_of_none(other) if relative and other < 1 else 1
            found.append(divergence(_shares(F.col(counts), F.col(rest)), [*fixed, other]) / unit)
        return F.coalesce(F.least(*found), F.lit(0.0))

    far = (F.col("class_distance") > rules.class_distance) | (F.col("word_distance") > rules.word_distance)
    judged = counted.withColumns(
        {"class_distance": nearest("classes", "word_chars"), "word_distance": nearest("common", "n_words", relative=True)}
    )
    kept = ~F.col("base_failed") & ~((F.col("n_words") >= rules.compared_words) & far)
    return judged.withColumn("kept", kept).drop("lang", "classes", "common")
