"""Language identification in two steps.

A text is first put in a language family, then into one language of that
family. Both steps let linear support vector machines vote, one for each pair
of classes, over frequencies of hashed byte trigrams of the whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.sampling import sample_per_label
from strata.llm.text import release_memory, text_slices

UNDETERMINED = "und"

#: ISO 639-1 codes by family; a language that is not listed is a family alone.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "pl", "cs", "uk", "bg", "sr", "hr", "sk", "sl"),
}

FEATURES = 2048

_FOLD = np.full(256, 32, dtype=np.int64)  # digits, punctuation and controls read as a space
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def trigram_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Rows of length-normalised square roots of trigram counts, slice by slice."""
    for _, data, bounds in text_slices(texts):
        count = len(bounds) - 1
        codes = _FOLD[data]
        hashed = (codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:] * 7 + (codes[:-2] ^ codes[2:]) * 127) % FEATURES
        text = np.repeat(np.arange(count), np.diff(bounds))
        within = text[:-2] == text[2:]
        counts = np.bincount((text[:-2] * FEATURES + hashed)[within], minlength=count * FEATURES)
        rows = np.sqrt(counts.reshape(count, FEATURES)).astype(np.float32)
        yield rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


#: Rows, and columns of a product, that a fit works on at a time in double precision.
_BLOCK = 256


def fit_svm(rows: np.ndarray, positive: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss, by Newton steps.

    Beside ``rows`` it holds one matrix of the features' products and the solver's copy of it.
    """
    y = np.where(positive, 1.0, -1.0)
    size = rows.shape[1] + 1
    weights, inside = np.zeros(size), None

    def blocks() -> Iterator[tuple[slice, np.ndarray]]:
        for first in range(0, len(rows), _BLOCK):
            part = rows[first : first + _BLOCK]
            yield slice(first, first + len(part)), np.hstack([part, np.ones((len(part), 1))])

    for _ in range(20):
        violated = np.concatenate([y[at] * (x @ weights) < 1 for at, x in blocks()])
        if inside is not None and (violated == inside).all():
            break
        inside = violated
        products, target = np.zeros((size, size)), np.zeros(size)
        np.fill_diagonal(products, penalty)
        products[-1, -1] = 1e-6
        for at, x in blocks():
            x = x[inside[at]]
            target += x.T @ y[at][inside[at]]
            for first in range(0, size, _BLOCK):
                products[:, first : first + _BLOCK] += x.T @ x[:, first : first + _BLOCK]
        weights = np.linalg.solve(products, target)
        del products
    return weights


@dataclass
class Vote:
    """One machine for each pair of classes; the class with most votes wins."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> Vote:
        classes = sorted(set(labels))
        pairs = list(combinations(range(len(classes)), 2))
        weights = []
        for a, b in pairs:
            chosen = (labels == classes[a]) | (labels == classes[b])
            weights.append(fit_svm(rows[chosen], labels[chosen] == classes[a]))
        return cls(classes, pairs, np.array(weights).reshape(len(pairs), rows.shape[1] + 1))

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winner's index, and the mean confidence of its machines from 0 to 1."""
        votes, sure = np.zeros((len(rows), len(self.classes))), np.zeros((len(rows), len(self.classes)))
        margins = rows @ self.weights[:, :-1].T + self.weights[:, -1]
        for (a, b), margin in zip(self.pairs, margins.T, strict=True):
            chance = 1 / (1 + np.exp(-4 * np.clip(margin, -50, 50)))
            votes[:, a] += margin >= 0
            votes[:, b] += margin < 0
            sure[:, a] += chance
            sure[:, b] += 1 - chance
        others = max(1, len(self.classes) - 1)
        best = np.argmax(votes + sure / (others + 1), axis=1)
        score = sure[np.arange(len(rows)), best] / others if self.pairs else np.ones(len(rows))
        return best, score


@dataclass
class LanguageModel:
    """The machines that separate families, and those of each family's languages."""

    families: Vote | None
    languages: dict[str, Vote]

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        names, scores = np.full(len(rows), UNDETERMINED, dtype=object), np.zeros(len(rows))
        if self.families is None:
            return names, scores
        family, sure = self.families.predict(rows)
        for index, name in enumerate(self.families.classes):
            own = np.flatnonzero(family == index)
            if len(own):
                language, within = self.languages[name].predict(rows[own])
                names[own] = np.array(self.languages[name].classes, dtype=object)[language]
                scores[own] = sure[own] * within
        return names, scores


def fit_language_model(
    labelled: DataFrame, rows_per_language: int = 600, families: dict[str, tuple[str, ...]] | None = None
) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of about ``rows_per_language`` rows of each language.

    Rows with a null in either are left out. The sample's features, 8 kB a row,
    go to the driver. Without any rows the model answers ``und``.
    """
    family_of = {code: name for name, codes in (families or FAMILIES).items() for code in codes}
    labelled = labelled.select("text", "lang").where(F.col("text").isNotNull())
    sample = sample_per_label(labelled, "text", "lang", rows_per_language)
    features = sample.select("lang", _trigrams("text").alias("features")).toArrow()
    labels = np.array(features["lang"].to_pylist(), dtype=object)
    if not len(labels):
        return LanguageModel(None, {})
    rows = np.empty((len(labels), FEATURES), dtype=np.float32)
    for row, packed in zip(rows, features["features"], strict=True):
        row[:] = np.frombuffer(packed.as_buffer(), dtype=np.float32)
    del features
    group = np.array([family_of.get(x, x) for x in labels], dtype=object)
    model = LanguageModel(
        Vote.fit(rows, group), {name: Vote.fit(rows[group == name], labels[group == name]) for name in set(group)}
    )
    del rows
    release_memory()
    return model


def _trigrams(text: str) -> Column:
    def features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array([row.tobytes() for rows in trigram_features(column) for row in rows], pa.binary())

    return _per_text(features, "binary")(text)


def _per_text(function: Callable, result: str) -> Callable:
    function.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(function, result)


def predict_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each text.

    Texts that are null or have no letter get ``und`` and 0. Equal texts get
    equal answers; nothing but the text is looked at.
    """

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            found = [model.predict(rows) for rows in trigram_features(column)]
            names = [name for part, _ in found for name in part]
            scores = np.concatenate([part for _, part in found]) if found else np.zeros(0)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    has_letter = F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))
    return F.when(has_letter, _per_text(predict, "struct<lang:string,score:double>")(text)).otherwise(nothing)
