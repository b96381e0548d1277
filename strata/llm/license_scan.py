"""Finding licence notices by an exact set-similarity join.

Texts are cut into overlapping blocks of words. A block meets a template when it
holds a given part of the template's distinct words. Words are ordered from
rarest to commonest in the corpus; a block that meets a template must hold one
of the template's first words in that order, so the join is on these few. The
block's length and the words' positions in the order then rule out most pairs
before the exact overlap is taken.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.expressions import let, lower_ascii, strings

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """Words that mark a licence; a ``phrase`` counts wherever it stands word for word."""

    label: str
    text: str
    phrase: bool = False

    @property
    def words(self) -> list[str]:
        return re.findall(WORD, self.text)


PHRASES = (
    Template("gpl", "gnu general public license", phrase=True),
    Template("apache", "apache license", phrase=True),
    Template("cc-by", "cc by", phrase=True),
    Template("mit", "mit license", phrase=True),
)

#: The opening words of common notices.
NOTICES = (
    Template("agpl", "under the terms of the gnu affero general public license"),
    Template("apache", "you may not use this file except in compliance with the license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc-by", "licensed under a creative commons attribution international license"),
    Template("cc0", "has waived all copyright and related or neighboring rights to this work"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    Template("lgpl", "under the terms of the gnu lesser general public license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("mpl", "subject to the terms of the mozilla public license"),
    Template("reserved", "all rights reserved"),
)


def _distinct(words: list[str]) -> list[str]:
    return list(dict.fromkeys(words))


def scan_licenses(
    docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES, threshold: float = 0.8
) -> DataFrame:
    """Find every block of ``text`` that holds ``threshold`` of a template's distinct words.

    Returns for each row of ``docs``: ``doc_id``, ``n_words``, and ``matches``,
    an array of structs with the template's ``label``, ``phrase`` flag, the
    ``containment`` reached, and the ``places`` (word indices from 0) where a
    phrase stands word for word; other templates have none. A phrase without a
    place is not a match. Null and empty texts have no words and no matches;
    rows equal in id and text get the same matches. The templates are a short
    list: their words are sent to every task.
    """
    stride = max(len(template.words) for template in templates)
    vocabulary = sorted({word for template in templates for word in template.words})
    read = docs.select(
        "doc_id",
        F.xxhash64("text").alias("copy"),
        F.coalesce(
            F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(WORD), F.lit(0)), F.array().cast("array<string>")
        ).alias("words"),
    )

    held = read.select(F.explode(F.array_intersect("words", strings(vocabulary))).alias("word"))
    count = dict(held.groupBy("word").count().collect())
    order = sorted(vocabulary, key=lambda word: (count.get(word, 0), word))
    postings, firsts = [], set()
    for number, template in enumerate(templates):
        own = sorted(_distinct(template.words), key=order.index)
        need = math.ceil(threshold * len(own) - 1e-9)
        for position, word in enumerate(own[: len(own) - need + 1]):
            postings.append((word, number, position, len(own), need))
            firsts.add(word)
    index = docs.sparkSession.createDataFrame(
        postings, "word string, template int, template_position int, size int, need int"
    )

    # Every run of ``stride`` words lies whole in the block that begins at or before it.
    blocks = read.where(F.arrays_overlap("words", strings(sorted(firsts)))).select(
        "doc_id",
        "copy",
        F.explode(
            let(
                F.col("words"),
                lambda words: F.transform(
                    F.sequence(F.lit(0), F.floor((F.size(words) - 1) / stride).cast("int")),
                    lambda at: F.struct(
                        (at * stride).alias("start"), F.slice(words, at * stride + 1, F.lit(2 * stride)).alias("words")
                    ),
                ),
            )
        ).alias("block"),
    )
    blocks = blocks.where(F.arrays_overlap("block.words", strings(sorted(firsts)))).withColumn(
        "held", F.array_intersect(strings(order), F.col("block.words"))
    )
    rest = F.least(F.col("size") - F.col("template_position"), F.size("held") - F.col("position"))
    pairs = (
        blocks.select("*", F.posexplode("held").alias("position", "word"))
        .join(F.broadcast(index), "word")
        .where((F.size("held") >= F.col("need")) & (rest >= 1))
        # The first shared word of a pair leaves room for enough others after it.
        .groupBy("doc_id", "copy", "block", "held", "template", "size", "need")
        .agg(F.max(rest).alias("most"))
        .where("most >= need")
    )
    own = F.element_at(F.array(*(strings(_distinct(t.words)) for t in templates)), F.col("template") + 1)
    pairs = pairs.withColumn("overlap", F.size(F.array_intersect("held", own))).where("overlap >= need")
    matches = pairs.select(
        "doc_id",
        "copy",
        F.struct(
            F.element_at(strings([t.label for t in templates]), F.col("template") + 1).alias("label"),
            F.element_at(F.array(*(F.lit(t.phrase) for t in templates)), F.col("template") + 1).alias("phrase"),
            (F.col("overlap") / F.col("size")).alias("containment"),
            _places(F.col("block"), F.col("template"), templates, stride).alias("places"),
        ).alias("match"),
    ).where(~F.col("match.phrase") | (F.size("match.places") > 0))
    matches = matches.groupBy("doc_id", "copy").agg(F.sort_array(F.collect_list("match")).alias("matches"))

    left, right = read.select("doc_id", "copy", F.size("words").cast("long").alias("n_words")), matches
    same = left.doc_id.eqNullSafe(right.doc_id) & left.copy.eqNullSafe(right.copy)
    nothing = F.array().cast(matches.schema["matches"].dataType)
    return left.join(right, same, "left").select(
        left.doc_id, "n_words", F.coalesce("matches", nothing).alias("matches")
    )


def _places(block: Column, template: Column, templates: tuple[Template, ...], stride: int) -> Column:
    """Where the phrase stands in the first half of the block; the next block has the rest."""

    def of(words: list[str]) -> Column:
        stands = lambda at: F.slice(block["words"], at + 1, F.lit(len(words))) == strings(words)
        starts = F.filter(F.sequence(F.lit(0), F.lit(stride - 1)), stands)
        return F.transform(starts, lambda at: (at + block["start"]).cast("int"))

    places = F.array().cast("array<int>")
    for number, phrase in enumerate(templates):
        if phrase.phrase:
            places = F.when(template == number, of(phrase.words)).otherwise(places)
    return places


def summarise_licenses(found: DataFrame) -> DataFrame:
    """One row of counts and labels for each text that ``scan_licenses`` has read.

    ``n_base`` counts all places of phrases, ``first_word`` and ``last_word``
    are the smallest and largest (null for none), ``base_labels`` are the
    phrases' labels and ``labels`` those of all templates, distinct, sorted and
    joined by commas. ``score`` is the largest containment, 0 for no match.
    """
    phrases = F.filter("matches", lambda match: match["phrase"])
    places = F.flatten(F.transform(phrases, lambda match: match["places"]))
    joined = lambda matches: F.array_join(F.sort_array(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        joined(phrases).alias("base_labels"),
        joined(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda match: match["containment"])), F.lit(0.0)).alias("score"),
    )
