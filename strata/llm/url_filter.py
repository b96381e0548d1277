"""Allowing and blocking urls by rules, and by a model where no rule fits.

Editors keep a short list of rules for hosts and paths. The urls that the rules
decide are labelled rows for a logistic regression on hashed character n-grams
of host and path, which carries the editors' judgement over to all other urls.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.expressions import lower_ascii
from strata.llm.sampling import sample_per_label

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """Applies to ``host`` and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path; both empty for null and for text without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return lower_ascii(part(1)), part(2)


def fitting_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``name`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda rule: (len(rule.name), rule.name)):
        fits = host.rlike(rf"(^|\.){re.escape(rule.host)}\z") & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def character_ngrams(host: Column, path: Column, sizes: tuple[int, ...] = (3, 4, 5)) -> Column:
    """The n-grams of both parts, marked by part, with the parts' ends as characters."""

    def of(part: Column, mark: str, size: int) -> Column:
        text = F.concat(F.lit("^"), part, F.lit("$"))
        starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1))
        grams = F.transform(starts, lambda at: F.concat(F.lit(mark), F.substring(text, at, F.lit(size))))
        return F.coalesce(grams, F.array().cast("array<string>"))

    return F.concat(*(of(part, mark, size) for mark, part in (("h", host), ("p", path)) for size in sizes))


def fit_url_model(labelled: DataFrame, rows_per_label: int = 5000, features: int = 1 << 14) -> PipelineModel | str:
    """Fit on ``host``, ``path`` and ``verdict`` of about ``rows_per_label`` rows of each verdict.

    With fewer than two verdicts there is nothing to tell apart: the answer is
    then the only verdict, or ``allow`` when there are no rows.
    """
    labelled = labelled.select("host", "path", "verdict").distinct()
    sample = sample_per_label(labelled.withColumn("url", F.concat("host", "path")), "url", "verdict", rows_per_label)
    verdicts = sorted(row[0] for row in sample.select("verdict").distinct().collect())
    if len(verdicts) < 2:
        return verdicts[0] if verdicts else ALLOW
    hashed = HashingTF(numFeatures=features, binary=True, inputCol="grams", outputCol="features")
    rows = hashed.transform(
        sample.select(
            character_ngrams(F.col("host"), F.col("path")).alias("grams"),
            (F.col("verdict") == BLOCK).cast("double").alias("label"),
        )
    )
    regression = LogisticRegression(regParam=0.01, maxIter=40, probabilityCol="chance", rawPredictionCol="margin")
    return PipelineModel([hashed, regression.fit(rows)])


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Judge each row's ``url`` by the rules, or else by the model that the ruled urls train.

    Returns ``page_id``, ``host``, ``path``, the ``rule`` that fits (null for
    none) and the ``verdict``, one row for each row of ``pages``, in which only
    ``page_id`` and ``url`` are read. A null url has an empty host and path and
    is judged like any other that no rule fits.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    model = fit_url_model(urls.where("found is not null").select("host", "path", F.col("found.verdict").alias("verdict")))
    if isinstance(model, str):
        judged, otherwise = urls, F.lit(model)
    else:
        judged = model.transform(urls.withColumn("grams", character_ngrams(F.col("host"), F.col("path"))))
        otherwise = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("found.name").alias("rule"),
        F.coalesce(F.col("found.verdict"), otherwise).alias("verdict"),
    )
