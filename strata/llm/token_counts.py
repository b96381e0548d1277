"""Counts the tokens of texts, and remembers the counts for the next run.

A stored table maps digests of texts to their counts, for each version of a
tokenizer. A run joins its texts' digests with that table, encodes one copy of
each text that it doesn't have, and appends those counts to it.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_STORED = "content binary, n_tokens long"

#: Words whose counts a process remembers: at most twice as many, about 150 MB.
REMEMBERED = 500_000


class WordCounter:
    """Counts tokens word by word, for tokenizers that drop white space.

    No token of theirs reaches over white space, so the counts of the words add
    up to the text's. The library sees only words that it hasn't seen lately,
    and never a long text at once.
    """

    def __init__(self, definition: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
        from tokenizers import Tokenizer

        self.encode = Tokenizer.from_buffer(definition).encode_batch_fast
        self.known: dict[str, int] = {}
        self.older: dict[str, int] = {}

    def count(self, text: str) -> int:
        words = re.split(r"[ \t-\r]+", text)
        known = self.known
        missing = {word for word in words if word not in known}
        if missing:
            if len(known) + len(missing) > REMEMBERED:
                self.older, self.known = known, {}
                return self._count_new(words)
            self._learn(missing)
        return sum(map(known.__getitem__, words))

    def _learn(self, missing: set[str]) -> None:
        new = [word for word in missing if word not in self.older]
        self.known.update((word, self.older[word]) for word in missing if word in self.older)
        for first in range(0, len(new), 1000):
            part = new[first : first + 1000]
            self.known.update(zip(part, map(len, self.encode(part, add_special_tokens=False)), strict=True))

    def _count_new(self, words: list[str]) -> int:
        self._learn(set(words))
        return sum(map(self.known.__getitem__, words))


_COUNTERS: dict[str, WordCounter] = {}


def tokenizer_version(definition: bytes) -> str:
    """A digest of everything that decides a count: the tokenizer's file and the library's version."""
    import tokenizers

    return hashlib.sha256(definition + tokenizers.__version__.encode()).hexdigest()


def normalised(text: Column) -> Column:
    """Text with one space for each run of white space, which tokenizers that drop it count alike."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " ")


def stored_counts(spark: SparkSession, folder: str, version: str) -> DataFrame:
    """The counts that earlier runs appended for this version of a tokenizer."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{version}")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], _STORED)
    return spark.read.schema(_STORED).parquet(f"{folder}/{version}")


def count_tokens(docs: DataFrame, tokenizer: str, folder: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to every row of ``docs``.

    ``tokenizer`` is the path of a ``tokenizers`` file whose pre-tokenizer
    drops white space; ``folder`` holds the stored counts and must be shared by
    all executors. Special tokens are not added, and those in a text count as
    the library reads them. Null is an empty text, with no tokens. Repeated
    texts are encoded once. Columns of these two names are replaced.

    A run that is stopped appends nothing. Two runs at once may store a count
    twice, which changes no result.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        definition = file.read()
    version = tokenizer_version(definition)
    shared = spark.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if version not in _COUNTERS:
            _COUNTERS.clear()
            _COUNTERS[version] = WordCounter(shared.value)
        count = _COUNTERS[version].count
        for batch in batches:
            counts = [count(value.as_py()) for value in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64())], ["content", "n_tokens"])

    digest = next(name for name in map("content{}".format, range(len(docs.columns) + 1)) if name not in docs.columns)
    rows = docs.drop("n_bytes", "n_tokens").withColumns(
        {
            "n_bytes": F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("long"),
            digest: F.unhex(F.sha2(normalised(F.col(text)), 256)),
        }
    )
    texts = rows.select(F.col(digest).alias("content"), normalised(F.col(text)).alias("text"))
    missing = texts.join(stored_counts(spark, folder, version), "content", "left_anti").dropDuplicates(["content"])
    missing.mapInArrow(encode, _STORED).write.mode("append").parquet(f"{folder}/{version}")

    counts = stored_counts(spark, folder, version).groupBy(F.col("content").alias(digest)).agg(F.max("n_tokens").alias("n_tokens"))
    return rows.join(counts, digest, "left").drop(digest)
