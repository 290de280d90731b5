"""MinHash groups against brute force over full shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from corpus_rows import regular_words, words
from ventwise.llm.cells import links_in_groups
from ventwise.llm.components import components
from ventwise.llm.jobs import minhash_groups
from ventwise.llm.minhash import minhash_duplicates, similar_signatures
from ventwise.llm.storage import work_folder


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}


def brute(docs):
    """(id, set size, smallest id reachable, kept) over all pairs."""
    sets = [shingles(t) for _, t in docs]
    root = list(range(len(docs)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and min(len(a), len(b)) >= 0.85 * max(len(a), len(b)) and 100 * len(a & b) >= 85 * len(a | b):
                root[find(i)] = find(j)
    names = {}
    for i, (doc_id, _) in enumerate(docs):
        names.setdefault(find(i), []).extend([doc_id] if doc_id is not None else [])
    least = [min(names[find(i)], default=None) for i in range(len(docs))]
    return sorted(((d, len(s), c, d is not None and d == c) for (d, _), s, c in zip(docs, sets, least)), key=repr)


def copies():
    """Families of texts with ever more words changed, so that some only meet through others."""
    draw, docs = random.Random(4), []
    for family in range(12):
        base = words(family, draw.choice([3, 5, 9, 40, 80, 400])).split()
        for copy in range(25):
            text = list(draw.choice([base, docs[-1][1].split() if copy else base]))
            for _ in range(draw.randint(0, 1 + len(text) // 150)):
                text[draw.randrange(len(text))] = f"new{draw.random()}"
            docs.append((10_000 - len(docs), draw.choice([" ", "\n "]).join(text).upper() if copy % 3 == 0 else " ".join(text)))
    return docs + [(i, w) for i, w in enumerate(regular_words(1024))]


@pytest.mark.parametrize("limits", [{}, {"most_rows": 8, "most_shingles": 900}])
def test_groups_equal_brute_force(spark, odd_documents, limits):
    docs = copies() + [(r.doc_id, r.text) for r in odd_documents.collect()]
    table = spark.createDataFrame([(i, t, 5) for i, t in docs], "doc_id long, text string, node int").repartition(4)
    want = brute(docs)
    assert sorted(map(tuple, minhash_duplicates(table, **limits).collect()), key=repr) == want
    assert len({c for _, _, c, _ in want}) < 200


def test_large_groups_lose_no_link(spark):
    """Signatures that drift away from the pivot still connect through their neighbours."""
    rng, node, rows = np.random.default_rng(3), 0, []
    for group in range(3):
        now = rng.integers(0, 256, 20, dtype=np.uint8)
        for _ in range(70):
            now = now.copy()
            now[rng.integers(0, 20, rng.integers(0, 8))] = rng.integers(0, 256)
            rows.append((group, node := node + 1, now.tobytes()))
    data = spark.createDataFrame([(n, bytearray(d)) for _, n, d in rows], "node long, data binary")
    groups = spark.createDataFrame([(g, n, 1) for g, n, _ in rows], "group long, node long, weight long")
    found = []
    for most in (1000, 9):
        links = links_in_groups(groups, data, lambda d: similar_signatures(d, 16), most, work_folder(spark, "cells"))
        found.append({r.node: r.component for r in components(links).collect()})
    assert found[0] == found[1] and 3 < len(set(found[0].values())) < 100


def test_registered_job_and_empty_tables(spark, no_documents):
    folder = work_folder(spark, "tables")
    docs = copies()[:60]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    assert sorted(map(tuple, minhash_groups(spark, folder).collect()), key=repr) == brute(docs)
    assert minhash_duplicates(no_documents).count() == 0
    with pytest.raises(ValueError):
        minhash_duplicates(no_documents, percent=50)
