"""Toxic passages by maximum-scoring segments.

Every word scores by how much likelier it is in toxic than in clean labelled
texts. A linear scan finds all maximal segments of high total score, and an
extreme-value law, fitted on clean texts, tells how surprising each is in a text
of that length. What goes beyond chance adds up to the score of the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.sampling import sample_per_label

#: Inflected and compounded forms share their first letters, so words are cut here.
STEM = 5

#: Stems with weaker evidence than this count as neutral.
LEAST_WEIGHT = 0.7

_STEM = re.compile(rf"([^\W\d_]{{1,{STEM}}})[^\W\d_]*")


def stems(text: str | None) -> list[str]:
    return _STEM.findall((text or "").lower())


def log_odds(toxic: Counter, clean: Counter, ratio: float, prior: float = 1.0) -> dict[str, float]:
    """Log-odds of each stem under a Dirichlet prior, drawn towards 0 by two standard errors.

    ``ratio`` is the number of clean texts for one toxic text.
    """
    ratio = math.log(ratio)
    weights = {}
    for stem in toxic.keys() | clean.keys():
        a, b = toxic[stem] + prior, clean[stem] + prior
        odds = math.log(a / b) + ratio
        weight = math.copysign(max(0.0, abs(odds) - 2 * math.sqrt(1 / a + 1 / b)), odds)
        if abs(weight) > LEAST_WEIGHT:
            weights[stem] = weight
    return weights


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(first, end, score)``, in one pass.

    They are disjoint; none can be made better by growing or shrinking it.
    """
    found: list[tuple[int, int, float, float]] = []  # first, end, total before first, total at end
    total = 0.0
    for at, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        first, low = at, before
        while found:
            # The nearest earlier segment that starts lower either absorbs the new one or stays apart.
            back = len(found) - 1
            while back >= 0 and found[back][2] >= low:
                back -= 1
            if back < 0 or found[back][3] >= total:
                break
            first, low = found[back][0], found[back][2]
            del found[back:]
        found.append((first, at + 1, low, total))
    return [(first, end, high - low) for first, end, low, high in found]


@dataclass
class ToxicityModel:
    """Word weights, the extreme-value law of clean texts, and the odds of a label."""

    weights: dict[str, float] = field(default_factory=dict)
    decay: float = 1.0
    offset: float = 0.0
    slope: float = 1.0
    bias: float = -4.0
    #: What each word costs, so that a segment ends where toxic words do.
    cost: float = 0.3

    def segments(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of words, and the maximal segments as first word, end and score."""
        words = stems(text)
        weigh, cost = self.weights.get, self.cost
        known = [(at, weight) for at, weight in enumerate(map(weigh, words)) if weight is not None]
        # A run of neutral words is one step: no segment begins or ends inside it.
        steps, scores, end = [], [], 0
        for at, weight in known:
            steps += (end, at)
            scores += (-cost * (at - end), weight - cost)
            end = at + 1
        return len(words), [(steps[a], steps[b - 1] + 1, score) for a, b, score in maximal_segments(scores)]

    def passages(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The summed surprise of a text, and its significant segments in words."""
        size, found = self.segments(text)
        chance = self.offset + math.log(size + 1)
        found = [(a, b, self.decay * score - chance) for a, b, score in found]
        found = [segment for segment in found if segment[2] > 0]
        return sum(score for _, _, score in found), found

    def probability(self, surprise: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * surprise + self.bias))))

    def calibrate(self, texts: list[str | None]) -> None:
        """Fit the Gumbel law of the best segment in clean texts, by its moments."""
        best = []
        for text in texts:
            size, found = self.segments(text)
            best.append((max((score for _, _, score in found), default=0.0), math.log(size + 1)))
        if len(best) > 1:
            top, size = np.array(best).T
            self.decay = min(2.0, math.pi / math.sqrt(6) / max(float(np.std(top)), 0.3))
            self.offset = float(np.mean(self.decay * top - size)) - 0.5772


def _weigh(texts: list[str | None], toxic: list[bool], rows: list[int]) -> dict[str, float]:
    """Weights from the number of different texts that hold a stem, so that copies and repeats don't count."""
    found = {True: Counter(), False: Counter()}
    sizes = {}
    for label, counts in found.items():
        different = {texts[i] for i in rows if toxic[i] is label}
        sizes[label] = len(different) + 1
        for text in different:
            counts.update(set(stems(text)))
    return log_odds(found[True], found[False], sizes[False] / sizes[True])


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope (never negative, drawn towards a half) and bias of a one-variable logistic fit."""
    slope, bias = 0.5, -2.0
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(slope * x + bias, -30, 30)))
        spread = chance * (1 - chance) + 1e-6
        rest = chance - y
        gradient = np.array([rest @ x + 0.1 * (slope - 0.5), rest.sum()])
        curve = np.array([[spread @ (x * x) + 0.1, spread @ x], [spread @ x, spread.sum() + 0.1]])
        step = np.clip(np.linalg.solve(curve, gradient), -1, 1)
        slope, bias = slope - step[0], bias - step[1]
    return max(0.0, float(slope)), float(bias)


def fit_on_texts(texts: list[str | None], toxic: list[bool], share: float | None = None) -> ToxicityModel:
    """Fit on a few thousand texts, where ``share`` of all labelled texts are toxic.

    The odds of a label come from texts that the weights have not seen.
    """
    halves = [[i for i in range(len(texts)) if i % 2 == part] for part in (0, 1)]
    surprise = np.zeros(len(texts))
    for seen, unseen in (halves, halves[::-1]):
        model = ToxicityModel(_weigh(texts, toxic, seen))
        model.calibrate([texts[i] for i in unseen if not toxic[i]])
        for i in unseen:
            surprise[i] = model.passages(texts[i])[0]
    model = ToxicityModel(_weigh(texts, toxic, sorted(halves[0] + halves[1])))
    model.calibrate([text for text, label in zip(texts, toxic, strict=True) if not label])
    if 0 < sum(toxic) < len(toxic):
        model.slope, model.bias = _logistic(surprise, np.array(toxic, dtype=float))
        if share is not None and 0 < share < 1:
            # The sample holds more toxic texts than the corpus.
            model.bias += math.log(share / (1 - share)) - math.log(sum(toxic) / (len(toxic) - sum(toxic)))
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_label: int = 2000) -> ToxicityModel:
    """Fit on ``text`` of ``docs`` and ``toxic`` (0 or 1) of ``labels``, joined by ``doc_id``.

    About ``rows_per_label`` labelled texts of each kind go to the driver. Null
    labels and ids are left out; with no labelled text, every score is low.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null")
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = known.agg(F.avg("toxic")).first()[0]
    known = sample_per_label(known, "doc_id", "toxic", rows_per_label)
    # The labels are a bounded sample, so that sending them to every task is safe.
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").orderBy("doc_id").select("text", "toxic").toArrow()
    return fit_on_texts(rows["text"].to_pylist(), [x == 1 for x in rows["toxic"].to_pylist()], share)


def toxic_passages(text: Column, model: ToxicityModel) -> Column:
    """A struct of ``score`` (0 to 1) and ``passages`` for each text.

    A passage has the index of its ``first`` and ``last`` word, counted in runs
    of letters, and its ``surprise``. Null and empty texts have no passage.
    """

    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            rows = []
            for text in column:
                surprise, found = model.passages(text.as_py())
                spans = [{"first": a, "last": b - 1, "surprise": s} for a, b, s in found]
                rows.append({"score": model.probability(surprise), "passages": spans})
            yield pa.array(rows, kind)

    span = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("surprise", pa.float64())])
    kind = pa.struct([("score", pa.float64()), ("passages", pa.list_(span))])
    judge.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    result = "struct<score:double,passages:array<struct<first:int,last:int,surprise:double>>>"
    return F.arrow_udf(judge, result)(text)
