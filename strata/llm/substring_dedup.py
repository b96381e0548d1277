"""Removing passages that stand more than once in a corpus.

Every window of words has an anchor, the run of a few words with the smallest
hash in it, so that equal windows share an anchor wherever they stand. Windows
in a row with the same anchor form a segment. Anchors that occur once rule out
their segments. Segments that are all the same are repeats as a whole. The
others, edges of repeated passages and edited copies, are collected by anchor
into shards, where an FM-index finds exactly which of their windows recur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.fm_index import FmIndex
from strata.llm.membership import bitmap_of, held
from strata.llm.storage import stored
from strata.llm.text import release_memory, span_hashes, split_words, text_slices

#: Segments that an index holds, of less than twice a window's words each. An anchor
#: that has more of them is too common for one task: its windows are counted instead.
SHARD_SEGMENTS = 20_000

_PLACE_BITS = 28

SPAN = "doc_id {id}, copy long, first int, end int"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` values in a row."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def segments(data: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Word hashes, and each segment's anchor, text, first word and number of windows."""
    words = split_words(data, bounds)
    count, size = len(words.hashes), max(1, window // 4)
    starts = np.flatnonzero(words.left() >= window)
    if not len(starts):
        return words.hashes, *(np.zeros(0, dtype=np.int64),) * 4, words.first
    runs = np.zeros(count, dtype=np.uint64)
    runs[: count - size + 1] = span_hashes(words.hashes, np.arange(count - size + 1), np.arange(size, count + 1))
    # The place breaks ties towards the left, in the same way in equal windows.
    ranked = (runs >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | np.arange(count, dtype=np.uint64)
    lowest = _sliding_minimum(ranked[: count - size + 1], window - size + 1)[starts]
    anchor = (lowest & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    begins = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    windows = np.diff(np.append(begins, len(starts)))
    text = np.searchsorted(words.first, starts[begins], side="right") - 1
    return words.hashes, runs[anchor[begins]], text, starts[begins], windows, words.first


def _read(docs: DataFrame, rows: Callable, schema: str) -> DataFrame:
    """Apply ``rows`` to every slice of texts; it gets ids, copies, and the slice's segments."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, bounds in text_slices(batch.column(2)):
                yield rows(batch.column(0), batch.column(1), start, data, bounds)

    return docs.select("doc_id", F.xxhash64("text").alias("copy"), "text").mapInArrow(read, schema)


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Spans of words covered by windows that also start elsewhere, in the same text or another.

    Rows have ``doc_id``, ``copy`` (a hash of the text), ``first`` and ``end``;
    spans of one text may overlap. Rows equal in id and text are copies of each
    other, so all of their windows recur.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = SPAN.format(id=kind)

    def anchors(ids: pa.Array, copies: pa.Array, start: int, data: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        hashes, anchor, _, first, windows, _ = segments(data, bounds, window)
        text = span_hashes(hashes, first, first + windows + window - 1)
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (anchor, text)], ["anchor", "segment"])

    every = _read(docs, anchors, "anchor long, segment long")
    common = stored(
        every.groupBy("anchor")
        .agg(F.count("*").alias("count"), (F.min("segment") == F.max("segment")).alias("same"))
        .where("count > 1")
    )
    mixed = common.where("not same")
    total = mixed.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    shards = 1 + total // SHARD_SEGMENTS
    hot = mixed.where(F.col("count") > SHARD_SEGMENTS)
    broadcast = docs.sparkSession.sparkContext.broadcast
    whole = broadcast(bitmap_of(common.where("same"), "anchor"))
    indexed, counted = broadcast(bitmap_of(mixed, "anchor")), broadcast(bitmap_of(hot, "anchor", 20))

    def same(ids: pa.Array, copies: pa.Array, start: int, data: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        _, anchor, text, first, windows, begins = segments(data, bounds, window)
        kept = held(whole.value, anchor)
        return _spans(ids, copies, start, text[kept], first[kept], windows[kept], begins, [("anchor", anchor[kept])])

    def different(ids: pa.Array, copies: pa.Array, start: int, data: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        hashes, anchor, text, first, windows, begins = segments(data, bounds, window)
        kept = held(indexed.value, anchor) & ~held(counted.value, anchor)
        anchor, text, first, windows = anchor[kept], text[kept], first[kept], windows[kept]
        batch = _spans(ids, copies, start, text, first, windows, begins, [("anchor", anchor)])
        parts = [hashes[a:b].tobytes() for a, b in zip(first, first + windows + window - 1, strict=True)]
        return batch.append_column("words", pa.array(parts, pa.binary()))

    def single(ids: pa.Array, copies: pa.Array, start: int, data: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        hashes, anchor, text, first, windows, begins = segments(data, bounds, window)
        kept = held(counted.value, anchor)
        text, first, windows = text[kept], first[kept], windows[kept]
        within = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        first, text = np.repeat(first, windows) + within, np.repeat(text, windows)
        own = span_hashes(hashes, first, first + window)
        return _spans(ids, copies, start, text, first, np.ones(len(first), dtype=np.int64), begins, [("anchor", own)])

    def _spans(ids, copies, start, text, first, windows, begins, more) -> pa.RecordBatch:
        own, at = pa.array(text + start), (first - begins[text]).astype(np.int32)
        columns = {"doc_id": ids.take(own), "copy": copies.take(own), "first": pa.array(at)}
        columns["end"] = pa.array((at + windows + window - 1).astype(np.int32))
        columns |= {name: pa.array(values.view(np.int64)) for name, values in more}
        return pa.RecordBatch.from_pydict(columns)

    def search(shard: pa.Table) -> pa.Table:
        found = _recurring(shard, window)
        release_memory()
        return found

    spans = _read(docs, same, f"{span}, anchor long").join(common.where("same").select("anchor"), "anchor", "left_semi")
    edges = _read(docs, different, f"{span}, anchor long, words binary")
    edges = edges.groupBy(F.pmod("anchor", F.lit(shards)).alias("shard")).applyInArrow(search, span)
    found = spans.select("doc_id", "copy", "first", "end").unionAll(edges)
    if not hot.isEmpty():
        windows = _read(docs, single, f"{span}, anchor long")
        recurring = windows.groupBy("anchor").count().where("count > 1").select("anchor")
        found = found.unionAll(windows.join(recurring, "anchor", "left_semi").select("doc_id", "copy", "first", "end"))
    return found


def _recurring(shard: pa.Table, window: int) -> pa.Table:
    """The spans of a shard's segments whose windows occur twice or more in the shard."""
    texts = shard["words"].combine_chunks().dictionary_encode()
    text = texts.indices.to_numpy()
    count = np.bincount(text)
    parts = [np.frombuffer(part, dtype=np.uint64) for part in texts.dictionary.to_pylist()]
    # A segment that occurs more than once is indexed twice, which says as much.
    indexed = parts + [part for part, times in zip(parts, count, strict=True) if times > 1]
    sizes = np.array([len(part) for part in indexed])
    ends = np.cumsum(sizes + 1) - 1
    joined = np.zeros(int(ends[-1]) + 1, dtype=np.int64)
    inside = np.ones(len(joined), dtype=bool)
    inside[ends] = False
    joined[inside] = np.unique(np.concatenate(indexed), return_inverse=True)[1] + 1
    alone = np.flatnonzero(count == 1)
    pattern, first, end = FmIndex(joined, window).repeated(
        joined, (ends - sizes)[alone], ends[alone], window
    )
    start = (ends - sizes)[alone][pattern]
    row = np.zeros(len(count), dtype=np.int64)
    row[text] = np.arange(len(text))
    several = np.flatnonzero(count[text] > 1)
    rows = np.concatenate([row[alone[pattern]], several])
    begin = shard["first"].to_numpy()
    firsts = np.concatenate([begin[rows[: len(pattern)]] + first - start, begin[several]])
    lasts = np.concatenate([begin[rows[: len(pattern)]] + end - start, shard["end"].to_numpy()[several]])
    taken = shard.select(["doc_id", "copy"]).take(pa.array(rows))
    taken = taken.append_column("first", pa.array(firsts.astype(np.int32)))
    return taken.append_column("end", pa.array(lasts.astype(np.int32)))


def _without(text: bytes, spans: list[dict[str, int]]) -> tuple[bytes, int]:
    """The text without the words in ``spans``, and how many those are."""
    starts = split_words(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)])).starts.tolist()
    starts.append(len(text))
    parts, at, removed = [], 0, 0
    for span in sorted(spans, key=lambda span: span["first"]):
        first = max(at, span["first"])
        if span["end"] > first:
            parts.append(text[starts[at] if at else 0 : starts[first]])
            removed += span["end"] - first
            at = span["end"]
    return b"".join([*parts, text[starts[at] :]]), removed


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word that lies in a run of ``window`` words found anywhere else too.

    Words are runs of characters other than ASCII white space, compared as they
    stand. All copies of a passage go, the first included. Returns the columns
    of ``docs`` with ``n_words``, ``n_removed`` and ``kept``, the text without
    these words and the white space after them; own columns of these names are
    replaced. Null and empty texts have no words. Every row of ``docs`` gives
    one row.
    """
    spans = repeated_spans(docs, window)
    # The spans of one text are no more than its words.
    spans = spans.groupBy("doc_id", "copy").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    spans = spans.select(F.col("doc_id").alias("span_id"), F.col("copy").alias("span_copy"), F.col("spans").alias("span_list"))

    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in columns:
            rows = []
            for text, places in zip(texts, found, strict=True):
                text = (text.as_py() or "").encode()
                count, removed = len(text.split()), 0
                if places.is_valid:
                    text, removed = _without(text, places.as_py())
                rows.append({"n_words": count, "n_removed": removed, "kept": text.decode()})
            yield pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))

    cut.__annotations__ = {"columns": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    same = docs["doc_id"].eqNullSafe(spans["span_id"]) & (F.xxhash64(docs["text"]) == spans["span_copy"])
    joined = docs.join(spans, same, "left")
    # A filter on what it returns would else run it a second time, in processes of its own.
    parts = F.arrow_udf(cut, "struct<n_words:long,n_removed:long,kept:string>").asNondeterministic()
    parts = parts(docs["text"], F.col("span_list"))
    joined = joined.select(*(docs[name] for name in docs.columns), parts.alias("span_parts"))
    return joined.withColumns({name: F.col(f"span_parts.{name}") for name in ("n_words", "n_removed", "kept")}).drop("span_parts")
