"""Finding benchmark questions in texts, also with other numbers and names.

Texts are read as templates: numbers, names and units become typed
placeholders. Windows of a few template words are joined by hash. A question
counts as leaked when a text covers enough of its windows word for word, or when
the values in the placeholders changed consistently, each value to one other. As
a text may hold several variants of a question, matches are also tested by place.

A capital at the start of a sentence may begin a name or any other word, so windows
with such words are read in both ways.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.membership import bitmap_of, held, split_rows
from strata.llm.storage import stored
from strata.llm.text import mix, span_hashes, split_words, text_slices

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces "
    "pound pounds lb lbs ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours "
    "day days week weeks month months year years cent cents dollar dollars euro euros percent mph kmh degrees"
).split()

NUMBER, NAME, UNIT = mix(np.array([1, 2, 3], dtype=np.uint64))

_WORD = np.arange(256, dtype=np.uint8)
_WORD[:128] = [ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)]
_DIGIT, _UPPER, _STOP = (np.zeros(256, dtype=bool) for _ in range(3))
_DIGIT[48:58] = _UPPER[65:91] = True
_STOP[[10, 33, 46, 58, 63]] = True

#: Bits of the bitmap that tells which windows any question may have.
FILTER_BITS = 24

SPAN = ["covered", "exact", "first_word", "last_word"]

WINDOW = "copy long, at int, window long, values binary, inside boolean, n_windows int"


class Template(NamedTuple):
    """One reading of some texts: hashes of the template's words, and of the values in placeholders (else 0).

    ``at`` numbers the words alike in all readings, ``first`` is each text's first
    word, and ``own`` tells which words no earlier reading has. ``inside`` marks
    names that may be the end of a longer one.
    """

    words: np.ndarray
    values: np.ndarray
    at: np.ndarray
    first: np.ndarray
    own: np.ndarray
    inside: np.ndarray


def templates(data: np.ndarray, bounds: np.ndarray) -> list[Template]:
    """Read words that open a sentence as plain words, as names, and as the begin of longer names."""
    plain = _WORD[data]
    words = split_words(plain, bounds)
    before = lambda marks: np.concatenate([[0], np.cumsum(marks[data])])
    digits, stops = before(_DIGIT), before(_STOP)
    number = digits[words.ends] > digits[words.starts]
    last_end = np.concatenate([[0], words.ends[:-1]])
    opening = stops[words.starts] > stops[last_end]
    opening[words.first[:-1][words.first[:-1] < len(opening)]] = True
    capital = _UPPER[data[words.starts]] & ~number if len(words.starts) else number
    name = capital & ~opening
    after_number = np.concatenate([[False], number[:-1]])
    unit = after_number & np.isin(words.hashes, _UNIT_HASHES)
    kinds = np.select([number, name, unit], [NUMBER, NAME, UNIT], np.uint64(0))
    # A name of several words, or a number with a point, is one placeholder.
    text = words.texts()
    joined = (kinds[1:] != 0) & (kinds[1:] == kinds[:-1]) & (text[1:] == text[:-1])
    begins = np.flatnonzero(np.concatenate([[True], ~joined])[: len(kinds)])
    ends = np.flatnonzero(np.concatenate([~joined, [True]])[: len(kinds)]) + 1
    kinds, plain_words, text = kinds[begins], words.hashes[begins], text[begins]
    texts = np.arange(len(bounds))

    def template(kinds: np.ndarray, kept: np.ndarray, ends: np.ndarray, own: np.ndarray) -> Template:
        kinds, values = kinds[kept], span_hashes(words.hashes, begins[kept], ends)
        read = np.where(kinds != 0, kinds, plain_words[kept]), np.where(kinds != 0, values, np.uint64(0))
        return Template(*read, kept, np.searchsorted(text[kept], texts), own[kept], goes_on[kept])

    every = np.arange(len(kinds))
    opens = (capital & opening)[begins] & (kinds == 0)
    named = np.where(opens, NAME, kinds)
    # Whether the word goes on with a name that the one before it began.
    goes_on = np.zeros(len(kinds), dtype=bool)
    goes_on[1:] = opens[:-1] & (kinds[1:] == NAME) & (text[1:] == text[:-1])
    begun = np.append(goes_on[1:], False)[: len(kinds)]
    kept = np.flatnonzero(~goes_on)
    return [
        template(kinds, every, ends, np.ones(len(kinds), dtype=bool)),
        template(named, every, ends, opens),
        template(named, kept, ends[kept + begun[kept]], begun),
    ]


def _hash_words(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), dtype=np.uint8)
    return split_words(data, np.array([0, len(data)])).hashes


_UNIT_HASHES = _hash_words(UNITS)


def _windows(rows: DataFrame, key: str, size: int, wanted: bytes | None) -> DataFrame:
    """The windows of each ``text``; with ``wanted``, a packed bitmap, only those that it may hold."""
    shared = rows.sparkSession.sparkContext.broadcast(wanted)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, bounds in text_slices(batch.column(2)):
                readings = templates(data, bounds)
                n_windows = np.maximum(np.diff(readings[0].first) - size + 1, 0)
                for words, values, at, first, own_words, inside in readings:
                    text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
                    fits = np.flatnonzero(np.arange(len(words)) + size <= first[1:][text])
                    # A window of placeholders alone would be found in any list of names.
                    if own_words is not readings[0].own:
                        has = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[[fits, fits + size]], axis=0)[0] > 0
                        fits = fits[has(own_words) & has(values == 0)]
                    hashes = span_hashes(words, fits, fits + size)
                    if shared.value is not None:
                        asked = held(shared.value, hashes)
                        fits, hashes = fits[asked], hashes[asked]
                    own = text[fits]
                    taken = [batch.column(i).take(pa.array(own + start)) for i in (0, 1)]
                    slots = [values[i : i + size].tobytes() for i in fits]
                    yield pa.RecordBatch.from_arrays(
                        [
                            *taken,
                            pa.array((at[fits] - readings[0].first[own]).astype(np.int32)),
                            pa.array(hashes.view(np.int64)),
                            pa.array(slots, pa.binary()),
                            pa.array(inside[fits]),
                            pa.array(n_windows[own].astype(np.int32)),
                        ],
                        [key, "copy", "at", "window", "values", "inside", "n_windows"],
                    )

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, F.xxhash64("text").alias("copy"), "text").mapInArrow(find, f"`{key}` {kind}, {WINDOW}")


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 8, coverage: float = 0.4) -> DataFrame:
    """Find questions of ``benchmark`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    Returns a row for each text and question that it leaks: ``doc_id``,
    ``copy`` (a hash of the text, for joining rows whose ids repeat),
    ``item_id``, the ``covered`` share of the question's windows, the share
    covered word for word (``exact``), and the template words ``first_word`` and
    ``last_word`` between which it lies. Texts without a leak have no row, rows
    equal in id and text have one. Null and empty texts, and questions shorter
    than ``window`` template words, leak nothing.
    """
    questions = _windows(benchmark, "item_id", window, None)
    wanted = bitmap_of(questions, "window", FILTER_BITS)
    found = _windows(docs, "doc_id", window, wanted).drop("n_windows").distinct()
    asked = questions.select(
        "item_id",
        "window",
        "n_windows",
        *(F.col(name).alias(f"item_{name}") for name in ("at", "values", "inside")),
    )
    # Eight bytes for each word of the window: pairs of the question's and the text's values.
    # A window that may begin inside a name does not have its whole value.
    part = lambda name, at: F.substring(F.col(name), at * 8 + 1, F.lit(8))
    pairs = F.transform(
        F.sequence(F.lit(0), F.lit(window - 1)),
        lambda at: F.struct(part("item_values", at).alias("asked"), part("values", at).alias("found")),
    )
    partial = F.col("inside") | F.col("item_inside")
    pairs = F.filter(pairs, lambda pair, at: (pair["asked"] != F.lit(bytes(8))) & ~((at == 0) & partial))
    same = F.when(F.col("values") == F.col("item_values"), F.col("item_at"))
    matched = found.join(asked, "window").withColumns({"same": same, "pairs": pairs, "place": F.col("at") - F.col("item_at")})

    # Words put into a variant move the rest of it, so its matches lie in one or more places near each other.
    # Variants lie a question's length apart. Narrow groups keep these apart, wide ones hold changed variants whole.
    question = Window.partitionBy("doc_id", "copy", "item_id")
    gap = F.col("place") - F.lag("place", 1).over(question.orderBy("place"))
    matched = matched.withColumn("gap", F.coalesce(gap, F.lit(0)))
    widths = [F.lit(0), F.lit(window // 2), F.floor(F.col("n_windows") / 2)]
    group = lambda width: F.sum((F.col("gap") > width).cast("long")).over(question.orderBy("place"))
    groups = F.array(*map(group, widths), F.lit(0).cast("long"))
    variants = (
        matched.withColumn("groups", groups)
        .select("*", F.posexplode("groups").alias("width", "group"))
        .groupBy("doc_id", "copy", "item_id", "width", "group")
        .agg(
            (F.count_distinct("item_at") / F.max("n_windows")).alias("covered"),
            (F.count_distinct("same") / F.max("n_windows")).alias("exact"),
            F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"),
            F.min("at").alias("first_word"),
            (F.max("at") + window - 1).alias("last_word"),
        )
    )
    # Different values may have become equal, but no value may have become two.
    consistent = F.size(F.array_distinct(F.transform("pairs", lambda pair: pair["asked"]))) == F.size("pairs")
    leaked = (F.col("exact") >= coverage) | ((F.col("covered") >= coverage) & consistent)
    # The last width holds all matches of the text.
    return (
        variants.groupBy("doc_id", "copy", "item_id")
        .agg(
            F.max(leaked).alias("leaked"),
            *(F.max(F.when(F.col("width") == len(widths), F.col(name))).alias(name) for name in SPAN),
        )
        .where("leaked")
        .drop("leaked")
    )


def without_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """The rows of ``docs`` for which ``find_leaks`` has no row, with all their columns."""
    leaked = stored(leaks.select(F.col("doc_id").alias("leaked_id"), F.col("copy").alias("leaked_copy")).distinct())
    key = F.xxhash64("doc_id", F.xxhash64("text"))
    clean, rest = split_rows(docs, key, leaked.select(F.xxhash64("leaked_id", "leaked_copy").alias("key")), "key")
    same = rest["doc_id"].eqNullSafe(leaked["leaked_id"]) & (F.xxhash64(rest["text"]) == leaked["leaked_copy"])
    return clean.unionAll(rest.join(leaked, same, "left_anti"))
