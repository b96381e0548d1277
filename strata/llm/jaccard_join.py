"""Groups of texts whose sets of word shingles have a high Jaccard similarity.

Sets are equal or similar. Equal ones are one node from the start. Similar ones
must share one of the first few shingles in an order that all sets follow, with
shingles of three texts or more last, so that passages that many texts quote do
not make these meet. Each set is first compared with one
leader, which joins large families of near copies by no more pairs than they
have members. What is left between different groups is searched with signature
trees, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.membership import bitmap_of, held, repeats_of
from strata.llm.signature_tree import possible_pairs
from strata.llm.storage import stored
from strata.llm.text import release_memory, span_hashes, split_words, text_slices

#: Rows of shared shingles in a block. A task searches one block, or one against another.
SHARD_ROWS = 100_000

#: 64-bit words of the bitmaps in signature trees. Single sets also have a wider bitmap,
#: of four bits or more for each shingle, which folds to this one.
SIGNATURE_WORDS = 32


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in ascending order, and where each text's begin.

    A text with fewer words than a shingle has its whole sequence as the only one.
    """
    words = split_words(data, bounds, lower=True)
    counts = np.diff(words.first)
    starts = np.flatnonzero(words.left() >= size)
    text = words.texts()[starts]
    short = np.flatnonzero((counts > 0) & (counts < size))
    begins, ends = np.concatenate([starts, words.first[short]]), np.concatenate([starts + size, words.first[short + 1]])
    text, hashes = np.concatenate([text, short]), span_hashes(words.hashes, begins, ends)
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(bounds)))


def set_ids(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    return span_hashes(hashes, first[:-1], first[1:]).view(np.int64)


def _least_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    return -(-sizes * percent // 100)


def _read(docs: DataFrame, size: int, rows: Callable, schema: str) -> DataFrame:
    """Apply ``rows`` to the sets of every slice of texts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, bounds in text_slices(batch.column(0)):
                columns = rows(*shingle_sets(data, bounds, size))
                columns = [x if isinstance(x, pa.Array) else pa.array(x) for x in columns]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = [part.split()[0] for part in schema.split(", ")]
    return docs.select("text").mapInArrow(read, schema)


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    width = 64 * SIGNATURE_WORDS
    while width < 4 * len(shingles):
        width *= 2
    marks = np.zeros(width, dtype=bool)
    marks[(shingles >> np.uint64(20)) % np.uint64(width)] = True
    return np.packbits(marks, bitorder="little").view(np.uint64)


def _folded(bitmap: np.ndarray, words: int) -> np.ndarray:
    return np.bitwise_or.reduce(bitmap.reshape(-1, words), axis=0)


def _may_be_similar(a: dict, b: dict, percent: int) -> bool:
    """Whether two sets' bitmaps leave room for the similarity. An unshared bit is an unshared shingle."""
    left, right = (np.frombuffer(side["wide"], dtype=np.uint64) for side in (a, b))
    words = min(len(left), len(right))
    left, right = _folded(left, words), _folded(right, words)
    most = min(
        a["size"] - int(np.bitwise_count(left & ~right).sum()), b["size"] - int(np.bitwise_count(right & ~left).sum())
    )
    return (100 + percent) * most >= percent * (a["size"] + b["size"])


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, the text's set and its size, and the set's bitmap."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, bounds in text_slices(batch.column(1)):
                hashes, first = shingle_sets(data, bounds, size)
                count = len(bounds) - 1
                wide = [_bitmap(hashes[first[i] : first[i + 1]]) for i in range(count)]
                bits = [_folded(part, SIGNATURE_WORDS).tobytes() for part in wide]
                columns = set_ids(hashes, first), np.diff(first), bits, [part.tobytes() for part in wide]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, count), *map(pa.array, columns)],
                    ["doc_id", "set", "size", "bits", "wide"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, set long, size long, bits binary, wide binary")


def similar_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group texts that are linked by a Jaccard similarity of ``percent`` or more.

    Sets hold the distinct runs of ``shingle`` words, A-Z read as a-z. Returns
    for each row of ``docs``: ``doc_id``, the set's size ``n_shingles``, and
    ``component_id``, the smallest id that links reach. Texts without words,
    null ones among them, have empty sets and are linked with nothing, so each
    keeps its own id. Rows with equal texts are linked.
    """
    texts = docs.select("text")
    members = stored(_signatures(docs, shingle))
    sets = members.where("size > 0").groupBy("set").agg(*(F.first(name).alias(name) for name in ("size", "bits", "wide")))
    sets = stored(sets)

    def every(column: pa.Array) -> Iterator[np.ndarray]:
        for _, data, bounds in text_slices(column):
            yield shingle_sets(data, bounds, shingle)[0]

    context = docs.sparkSession.sparkContext
    twice, often = map(context.broadcast, repeats_of(texts, every))
    release_memory()

    def firsts(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.diff(first)
        text = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((held(often.value, hashes), text))  # stable: hashes stay in ascending order
        place = np.arange(len(hashes)) - first[:-1][text]
        chosen = place < (sizes - _least_overlap(sizes, percent) + 1)[text]
        found, text = hashes[order][chosen], text[chosen]
        kept = held(twice.value, found)
        return found[kept].view(np.int64), set_ids(hashes, first)[text[kept]], sizes[text[kept]]

    rows = stored(_read(texts, shingle, firsts, "shingle long, set long, size long").distinct())
    shared = rows.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    rows = stored(rows.join(shared, "shingle"))

    # Each set is first compared with one leader, the one it shares most shingles with. A shingle's
    # leader is the set that meets most others: among copies with edits of their own, the original.
    weights = rows.groupBy("set").agg(F.sum("sets").alias("weight"))
    leaders = rows.join(weights, "set").groupBy("shingle").agg(F.max(F.struct("weight", "set"))["set"].alias("leader"))
    led = rows.join(leaders, "shingle").where("set != leader").groupBy("set", "leader").count()
    led = led.groupBy("set").agg(F.max(F.struct("count", "leader"))["leader"].alias("leader"))
    pairs = led.select(F.least("set", "leader").alias("a"), F.greatest("set", "leader").alias("b"))
    roots = connected_components(_verified(texts, sets, pairs.distinct(), shingle, percent))

    grouped = rows.join(roots, rows["set"] == roots["node"], "left")
    grouped = grouped.select("shingle", "set", F.coalesce("root", "set").alias("root"))
    several = grouped.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    apart = stored(grouped.join(several.select("shingle"), "shingle", "left_semi"))
    searched = _shards(apart.join(sets.select("set", "size"), "set"), percent)
    searched = searched.join(sets.select("set", "size", "bits"), "set").groupBy("low_block", "high_block")

    def search(shard: pa.Table) -> pa.Table:
        shingles = shard["shingles"].combine_chunks()
        row = np.repeat(np.arange(len(shard)), shingles.value_lengths().to_numpy())
        column = lambda name: shard[name].to_numpy()[row]
        bits = np.frombuffer(b"".join(shard["bits"].to_pylist()), dtype=np.uint64).reshape(-1, SIGNATURE_WORDS)
        # Two blocks are searched against each other, one block against itself.
        alone = column("low_block") == column("high_block")
        sides = np.where(alone, np.arange(len(row)), column("block") == column("high_block"))
        a, b = possible_pairs(shingles.flatten().to_numpy(), column("size"), bits[row], column("root"), sides, percent)
        both = np.sort(np.stack([column("set")[a], column("set")[b]], axis=1), axis=1)
        both = np.unique(both, axis=0) if len(both) else both
        return pa.table({"a": both[:, 0], "b": both[:, 1]})

    found = searched.applyInArrow(search, "a long, b long").distinct()
    more = _verified(texts, sets, found, shingle, percent)
    edges = roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more)
    roots = connected_components(edges)

    placed = members.join(roots, members["set"] == roots["node"], "left").select(
        "doc_id", "size", F.when(F.col("size") > 0, F.coalesce("root", "set")).alias("root")
    )
    ids = placed.where("root is not null").groupBy(F.col("root").alias("of")).agg(F.min("doc_id").alias("smallest"))
    return placed.join(ids, placed["root"] == ids["of"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id")
    )


def _shards(rows: DataFrame, percent: int) -> DataFrame:
    """Deal sets with a common ``shingle`` to pairs of blocks, so that no shingle needs one task for all its sets.

    Blocks follow the order of shingles and sizes. Most shingles lie in one block;
    those of a longer one meet in pairs, except where sizes or groups rule out a link.
    A set comes to a pair once, with all its shingles there, so that its bitmap is not repeated.
    """
    count = 1 + rows.count() // SHARD_ROWS
    rows = stored(rows.repartitionByRange(count, "shingle", "size", "set").withColumn("block", F.spark_partition_id()))
    parts = rows.groupBy("shingle", "block").agg(
        F.struct(
            F.min("size").alias("smallest"), F.max("size").alias("largest"), F.min("root").alias("first"), F.max("root").alias("last")
        ).alias("part")
    )
    side = lambda name: parts.select("shingle", F.col("block").alias(f"{name}_block"), F.col("part").alias(name))
    low, high = F.col("low"), F.col("high")
    one_group = F.least(low["first"], high["first"]) == F.greatest(low["last"], high["last"])
    pairs = side("low").join(side("high"), "shingle").where(
        (F.col("low_block") <= F.col("high_block")) & (100 * low["largest"] >= percent * high["smallest"]) & ~one_group
    )
    blocks = F.array_distinct(F.array("low_block", "high_block"))
    pairs = pairs.select("shingle", "low_block", "high_block", F.explode(blocks).alias("block"))
    return (
        rows.join(pairs, ["shingle", "block"])
        .groupBy("low_block", "high_block", "block", "set")
        .agg(F.collect_list("shingle").alias("shingles"), F.first("root").alias("root"))
    )


def _verified(texts: DataFrame, sets: DataFrame, pairs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs of sets that are really similar: first by their bitmaps, then by their shingles."""
    bits = lambda side: sets.select(F.col("set").alias(side), F.struct("size", "wide").alias(f"{side}_set"))

    def may(sides: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sides:
            both = zip(batch.column("a_set").to_pylist(), batch.column("b_set").to_pylist(), strict=True)
            kept = pa.array([_may_be_similar(a, b, percent) for a, b in both], pa.bool_())
            yield batch.select(["a", "b"]).filter(kept)

    likely = stored(pairs.join(bits("a"), "a").join(bits("b"), "b").mapInArrow(may, "a long, b long"))
    ids = likely.select(F.explode(F.array("a", "b")).alias("set"))
    wanted = texts.sparkSession.sparkContext.broadcast(bitmap_of(ids, "set"))
    release_memory()

    def whole(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        own = set_ids(hashes, first)
        kept = np.flatnonzero(held(wanted.value, own) & (np.diff(first) > 0))
        parts = [hashes[first[i] : first[i + 1]].view(np.int64) for i in kept]
        return own[kept], pa.array(parts, pa.list_(pa.int64()))

    full = _read(texts, shingle, whole, "set long, shingles array<long>")
    full = full.groupBy("set").agg(F.first("shingles").alias("shingles"))
    side = lambda name: full.select(F.col("set").alias(name), F.col("shingles").alias(f"{name}_shingles"))
    overlap = F.size(F.array_intersect("a_shingles", "b_shingles"))
    union = F.size("a_shingles") + F.size("b_shingles") - overlap
    return likely.join(side("a"), "a").join(side("b"), "b").where(100 * overlap >= percent * union).select("a", "b")
