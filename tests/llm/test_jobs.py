"""Jobs over whole folders, against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from strata.llm import jobs
from tests.llm.conftest import ODD_ROWS


@pytest.fixture
def folder(documents, tmp_path):
    """Writes ``(doc_id, text)`` rows as a corpus folder."""

    def make(rows):
        documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
        return str(tmp_path)

    return make


def test_digest_of_what_repeats_leave(spark, folder):
    # Unicode line ends and spaces are parts of words here; only ASCII white space separates them.
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [(1, f"one \x85"), (2, f"  {passage}\n "), (3, f" {passage} \t"), (4, f"{passage[3:]} end"), *ODD_ROWS]
    split = [re.findall(r"[^ \t-\r]+", text or "") for _, text in rows]
    windows = Counter(tuple(words[i : i + 35]) for words in split for i in range(len(words) - 34))
    expected = []
    for (key, _), words in zip(rows, split, strict=True):
        gone = {j for i in range(len(words) - 34) if windows[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(word for i, word in enumerate(words) if i not in gone)
        expected.append((key, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    found = jobs.repeated_passages_removed(spark, folder(rows)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
