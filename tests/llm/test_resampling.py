"""Importance resampling against the same sums over plain Python word lists."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from corpus_rows import regular_words, words
from ventwise.llm.jobs import benchmark_like_sample
from ventwise.llm.resampling import feature_counts, resample
from ventwise.llm.storage import work_folder


def features(text):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return w + [f"{a} {b}" for a, b in zip(w, w[1:])]


def plain(docs, target, percent=25):
    """(n_features, weight, score, rank) of each (id, text)."""
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    s, t = (Counter(bucket(f) for text in texts for f in features(text)) for texts in ([d[1] for d in docs], target))
    S, T, rows = s.total(), t.total(), []
    for doc_id, text in docs:
        gains = [math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000)))) for b in map(bucket, features(text))]
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        rows.append((doc_id, len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= 39), key=lambda r: (-r[3], r[0]))
    rank = {id(r): i + 1 for i, r in enumerate(able[:percent * len(able) // 100])}
    return sorted(((*r, rank.get(id(r))) for r in rows), key=repr)


def texts():
    line = words(3, 12)
    mixed = [f"{words(i, 5 + i % 30)}\n{line}\n \n{line.upper()}x,é{i % 4}\r\n" + "\n".join(words(i + j, 1) for j in range(i % 5)) for i in range(200)]
    return mixed + [*regular_words(1024), "\n", "\na\n\nb\n", "a" * 48 + " " + "b" * 49 + "\n" + "c" * 100]


def test_scores_equal_plain_sums(spark):
    docs, target = list(enumerate(texts())), [words(i, 40) for i in range(0, 60, 3)] + [None]
    folder = work_folder(spark, "tables")
    spark.createDataFrame(docs, "doc_id long, text string").repartition(5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    got = benchmark_like_sample(spark, folder)
    assert dict(got.dtypes) == {"doc_id": "bigint", "n_features": "bigint", "weight": "bigint", "score": "bigint", "rank": "bigint"}
    assert sorted(map(tuple, got.collect()), key=repr) == plain(docs, target)


def test_lines_count_like_whole_texts(spark):
    want = Counter(zlib.crc32(f.encode()) % 10_000 for t in texts() for f in features(t))
    counts = feature_counts(spark.createDataFrame([(t,) for t in texts()], "text string"), 10_000)
    assert {int(b): int(counts[b]) for b in np.flatnonzero(counts)} == dict(want)


def test_odd_documents(odd_documents, no_documents):
    docs = [(r.doc_id, r.text) for r in odd_documents.collect()]
    got = sorted(map(tuple, resample(odd_documents, odd_documents, percent=50).collect()), key=repr)
    assert [r[:4] for r in got] == [r[:4] for r in plain(docs, [t for _, t in docs])]
    assert sorted(r[4] for r in got if r[4]) == [1, 2]
    assert resample(no_documents, no_documents).count() == 0
    assert resample(odd_documents, no_documents).count() == len(docs)
