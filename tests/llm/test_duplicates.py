"""Near duplicates, repeated passages and benchmark leaks against brute force."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from corpus_rows import regular_words, words
from ventwise.llm.components import components
from ventwise.llm.decontamination import find_contamination, search_plan
from ventwise.llm.repeats import remove_repeats
from ventwise.llm.simhash import anchors, close_links, fingerprint, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_fingerprint(text):
    w = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def roots(nodes, linked):
    root = {n: n for n in nodes}
    find = lambda n: n if root[n] == n else find(root[n])
    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_close_values_always_share_an_anchor():
    rng = np.random.default_rng(0)
    x = rng.integers(0, 1 << 32, 3000, dtype=np.uint64)
    home = anchors(x)[:, 0]
    for bit in range(33):
        near = anchors(x ^ np.uint64(0 if bit == 32 else 1 << bit))
        assert (near == home[:, None]).any(axis=1).all()


@pytest.mark.parametrize("most_in_cell", [20_000, 3])
def test_links_connect_what_brute_force_connects(spark, most_in_cell):
    rng = np.random.default_rng(1)
    prints = [int(x) for x in rng.integers(-2**63, 2**63, 60)]
    for p in prints[:40]:
        for _ in range(4):
            for bit in rng.choice(63, rng.integers(0, 6), replace=False):
                p ^= 1 << int(bit)
            prints.append(p)
    prints = sorted(set(prints))
    want = roots(prints, [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3 and (a < 0) == (b < 0)] +
                 [(a, b) for a in prints for b in prints if a < 0 <= b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3])
    got = {r.node: r.component for r in components(close_links(spark.createDataFrame([(p,) for p in prints], "p long"), 3, most_in_cell)).collect()}
    assert {p: got.get(p, p) for p in prints} == want


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(50)] + [(1000, i) for i in range(60, 160)] + [(5, 5), (3, 2)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 51)}, **{i: 60 for i in range(61, 160)}, 1000: 60}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_of_odd_documents(odd_documents, no_documents):
    rows = odd_documents.collect()
    prints = {r.text: slow_fingerprint(r.text) for r in rows}
    assert all(fingerprint(t or "") == p for t, p in prints.items())
    first = roots(prints.values(), [(a, b) for a in prints.values() for b in prints.values() if (a ^ b).bit_count() <= 3])
    least = defaultdict(list)
    for r in rows:
        least[first[prints[r.text]]] += [r.doc_id] if r.doc_id is not None else []
    want = [(r.doc_id, f"{prints[r.text]:016x}", min(least[first[prints[r.text]]], default=None)) for r in rows]
    assert sorted(map(tuple, near_duplicates(odd_documents).collect()), key=repr) == sorted(want, key=repr)
    assert near_duplicates(no_documents).count() == 0


def shorten(docs, window):
    first = defaultdict(lambda: float("inf"))
    order = lambda i: float("1e30") if i is None else i
    split = [(i, WORD.findall(t or "")) for i, t in docs]
    for i, w in split:
        for j in range(len(w) - window + 1):
            first[tuple(w[j:j + window])] = min(first[tuple(w[j:j + window])], order(i))
    for i, w in split:
        gone = set()
        for j in range(len(w) - window + 1):
            if first[tuple(w[j:j + window])] < order(i):
                gone |= set(range(j, j + window))
        yield i, len(w), len(gone), [x for k, x in enumerate(w) if k not in gone]


@pytest.mark.parametrize("window,slice_bytes", [(13, 4 << 20), (5, 2000), (8, 2000)])
def test_repeated_passages_go_from_later_documents(spark, odd_documents, window, slice_bytes):
    docs = [(r.doc_id, r.text) for r in odd_documents.collect()]
    passage, rng = words(9, 60).split(), np.random.default_rng(2)
    for i in range(300):
        a, n = rng.integers(0, 50), rng.integers(3, 30)
        docs.append((1000 - i, "\n ".join([words(i, rng.integers(0, 40)), " ".join(passage[a:a + n]), words(i + 500, 9), "the end " * rng.integers(0, 12)])))
    table = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, n_words int").repartition(5)
    got = [(r.doc_id, r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in remove_repeats(table, window, slice_bytes=slice_bytes).collect()]
    assert sorted(got, key=repr) == sorted(shorten(docs, window), key=repr)


def test_texts_that_differ_in_one_regular_word_are_no_repeats(spark):
    rest = " ".join(words(5, 12).split())
    docs = spark.createDataFrame([(i, f"{w} {rest}") for i, w in enumerate(regular_words(1024))], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeats(docs).collect()] == [0, 0]


def test_texts_without_repeats_come_back_unchanged(odd_documents, no_documents):
    got = remove_repeats(odd_documents)
    assert set(got.columns) == set(odd_documents.columns) | {"n_removed"}
    kept = {r.doc_id: r.text for r in got.where("n_removed = 0").collect()}
    assert kept == {r.doc_id: r.text for r in odd_documents.collect() if r.doc_id in kept} and len(kept) == 9
    assert remove_repeats(no_documents).count() == 0


def test_benchmark_items_are_found_in_long_documents(spark, odd_documents, no_documents):
    items = [(i, words(100 + i, 14 + 3 * i)) for i in range(12)] + [(50, None), (51, "too short"), (52, words(111, 47))]
    docs = []
    for i in range(200):
        _, text = items[i % 12]
        held = text.split()[: int(len(text.split()) * (0.5 + i / 300))]
        docs.append((i, " ".join([words(2000 + i, 400), " , ".join(held).upper(), words(3000 + i, 200)])))
    docs.append((900, " . ".join(t for _, t in items if t)))
    shingles = lambda t: {tuple(w[j:j + 5]) for w in [re.findall(r"[^\W_]+", (t or "").lower())] for j in range(len(w) - 4)}
    held = {i: shingles(t) for i, t in items if shingles(t)}
    want = {(d, i): len(s & shingles(t)) for d, t in docs for i, s in held.items() if len(s & shingles(t)) >= 0.8 * len(s)}
    tests = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string").union(odd_documents.select("doc_id", "text").where("doc_id IS NULL"))
    got = {(r.doc_id, r.item_id): r.n_shared for r in find_contamination(table, tests).collect()}
    assert got == want and len(want) > 50
    assert find_contamination(no_documents, tests).count() == find_contamination(odd_documents, tests.where("false")).count() == 0


def test_longer_items_are_found_through_minhash_alone(spark):
    items = [(i, words(700 + i, 45 + 9 * i)) for i in range(8)]
    docs = []
    for i in range(160):
        held = items[i % 8][1].split()
        docs.append((i, " ".join([words(4000 + i, 300), *held[: int(len(held) * (0.5 + i / 300))], words(5000 + i, 100)])))
    shingles = lambda t: {tuple(t.split()[j:j + 5]) for j in range(len(t.split()) - 4)}
    want = {(d, i) for d, t in docs for i, x in items if len(shingles(t) & shingles(x)) >= 0.8 * len(shingles(x))}
    plan = search_plan([5, 6], [(5, 41), (6, 68)], 0.8, 1e-9, 128)
    assert len(plan) == 4 and all(0 < n < 2 << c for c, _, n in plan)             # no pair of classes falls back to shingles
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) > 50


def test_sizes_that_cannot_hold_an_item_never_meet():
    assert search_plan([0, 2], [(3, 11)], 0.8, 1e-9, 128) == []                   # up to 7 shingles, where 9 are needed
    assert search_plan([10], [(3, 11)], 0.8, 1e-9, 128) == [(10, 3, 0)]
