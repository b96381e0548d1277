"""Repeated passages and similar sets, against brute force over all pairs."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from strata.llm import jaccard_join, membership, substring_dedup
from strata.llm.fm_index import FmIndex
from strata.llm.jaccard_join import similar_groups
from strata.llm.membership import held
from strata.llm.substring_dedup import remove_repeats
from tests.llm.conftest import ODD_ROWS


def split(text):
    return (text or "").encode().split()


def without_repeats(rows, window):
    texts = [split(text) for _, text in rows]
    seen = Counter(tuple(words[i : i + window]) for words in texts for i in range(len(words) - window + 1))
    result = []
    for (key, _), words in zip(rows, texts, strict=True):
        kept = [True] * len(words)
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i : i + window])] > 1:
                kept[i : i + window] = [False] * window
        left = [word.decode() for word, stays in zip(words, kept, strict=True) if stays]
        result.append((key, len(words), len(words) - len(left), left))
    return sorted(result, key=repr)


@pytest.mark.parametrize("most_segments", [20_000, 5])
def test_repeats_are_those_of_brute_force(documents, letters, monkeypatch, most_segments):
    monkeypatch.setattr(substring_dedup, "SHARD_SEGMENTS", most_segments)
    rows = list(enumerate(letters(100, 40))) + ODD_ROWS
    found = remove_repeats(documents(rows), window=8).select("doc_id", "n_words", "n_removed", "kept").collect()
    assert sorted([(r[0], r[1], r[2], r[3].split()) for r in found], key=repr) == without_repeats(rows, 8)


def test_kept_text_keeps_its_line_breaks(documents):
    passage = "one two three four five six seven eight"
    found = remove_repeats(documents([(1, f"Alpha\nbeta {passage}\nend"), (2, passage)]), window=8)
    assert {r.doc_id: r.kept for r in found.collect()} == {1: "Alpha\nbeta end", 2: ""}


def test_empty_table(documents):
    assert remove_repeats(documents([]), window=8).count() == 0
    assert similar_groups(documents([])).count() == 0


def test_index_finds_every_repeated_window():
    chance = np.random.default_rng(1)
    for _ in range(50):
        parts = [list(chance.integers(1, 4, chance.integers(1, 30))) + [0] for _ in range(chance.integers(1, 8))]
        symbols = np.array(sum(parts, []))
        ends = np.flatnonzero(symbols == 0)
        starts = np.concatenate([[0], ends[:-1] + 1])
        _, first, end = FmIndex(symbols, 4).repeated(symbols, starts, ends, 4)
        found = {at for a, b in zip(first, end, strict=True) for at in range(a, b - 3)}
        seen = Counter(tuple(symbols[i : i + 4]) for i in range(len(symbols) - 3))
        wanted = {i for a, b in zip(starts, ends, strict=True) for i in range(a, b - 3) if seen[tuple(symbols[i : i + 4])] > 1}
        assert found == wanted


def linked_groups(rows, size, percent):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(rows)))

    def find(at):
        while root[at] != at:
            at = root[at]
        return at

    for a, left in enumerate(sets):
        for b in range(a):
            shared = len(left & sets[b])
            if shared and 100 * shared >= percent * (len(left) + len(sets[b]) - shared):
                root[find(a)] = find(b)
    groups = [find(at) for at in range(len(rows))]
    least = {g: min((rows[i][0] for i, own in enumerate(groups) if own == g and rows[i][0] is not None), default=None) for g in groups}
    return sorted([(row[0], len(own), least[g] if own else row[0]) for row, own, g in zip(rows, sets, groups, strict=True)], key=repr)


@pytest.mark.parametrize("block_rows", [100_000, 10])
def test_groups_are_those_of_brute_force(documents, letters, monkeypatch, block_rows):
    monkeypatch.setattr(jaccard_join, "SHARD_ROWS", block_rows)
    texts = letters(30, 60, "abfghijk")
    rows = []
    for at in range(200):
        words = texts[at % 30].split()
        if words and at % 3:
            words[at % len(words)] = "xyz"[at % 3]
        rows.append((at if at % 50 else None, " ".join(words)))
    rows += ODD_ROWS
    found = [tuple(row) for row in similar_groups(documents(rows), shingle=4, percent=85).collect()]
    assert sorted(found, key=repr) == linked_groups(rows, 4, 85)


def test_sets_of_one_shingle_are_searched_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SHARD_ROWS", 100)
    rows = spark.range(1000).selectExpr("7L as shingle", "id as set", "id as root", "10 + id % 50 as size")
    dealt = jaccard_join._shards(rows, 80).collect()
    tasks, sizes = {}, {key: 10 + key % 50 for key in range(1000)}
    for row in dealt:
        tasks.setdefault((row.low_block, row.high_block), set()).add(row.set)
    assert max(map(len, tasks.values())) < 500
    together = {(a, b) for sets in tasks.values() for a in sets for b in sets}
    assert all((a, b) in together for a in sizes for b in sizes if 100 * min(sizes[a], sizes[b]) >= 80 * max(sizes[a], sizes[b]))


def test_bitmaps_mark_every_repeated_hash(spark, monkeypatch):
    monkeypatch.setattr(membership, "_GATHERED", 50)
    chance = np.random.default_rng(3)
    hashes = chance.integers(0, 2**63, 3000, dtype=np.uint64)
    times = chance.integers(1, 5, len(hashes))
    rows = chance.permutation(np.repeat(hashes, times).view(np.int64)).tolist()
    table = spark.createDataFrame([(row,) for row in rows], "hash long").repartition(7)
    twice, often = membership.repeats_of(table, lambda column: iter([column.to_numpy().view(np.uint64)]), bits=24)
    assert held(twice, hashes)[times >= 2].all() and held(often, hashes)[times >= 3].all()
    # Slots of other hashes are shared by chance only.
    assert held(twice, hashes)[times < 2].mean() < 0.01 and held(often, hashes)[times < 3].mean() < 0.01
    assert not any(map(any, membership.repeats_of(table.limit(0), lambda column: iter([]), bits=20)))
