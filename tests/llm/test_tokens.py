"""Tokenization, token files, packing and counts against the tokenizers library and exact round trips."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corpus_rows import ODD, regular_words, words
from ventwise.llm.packing import Packer, pack_documents
from ventwise.llm.storage import stored, work_folder
from ventwise.llm.tokenfile import TokenFile, encode_file, pack_block, read_token_files, unpack_block, write_token_files
from ventwise.llm.tokens import tokenizer
from ventwise.llm.transducer import BETWEEN, TokenCounter, count_tokens

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def library(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_ids_and_counts_equal_the_library(tokenizers_dir, name):
    path = os.path.join(tokenizers_dir, name)
    whole, counter = Tokenizer.from_file(path), TokenCounter(path)

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet=st.sampled_from("aehinrstAEN ''.,!_-12²\n\t\réßñœ’日\x1ć"), max_size=60))
    def check(text):
        ids = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokenizer(path).ids(text), "<u4").tolist() == ids
        assert counter.count(text) == counter.count(text, chunk_chars=7) == len(ids)

    @settings(max_examples=100, deadline=None)
    @given(st.lists(st.text(alphabet=st.sampled_from("rstvldmeLS  ''._1\n\tß’×日"), max_size=30), max_size=20), st.integers(1, 60))
    def check_many(texts, most_chars):
        got = [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer(path).each(texts, most_chars)]
        assert got == [x.ids for x in whole.encode_batch(texts, add_special_tokens=False)]

    check()
    check_many()
    for text in ODD:
        assert counter.count(text or "", 1000) == len(library(path, text))


def test_chunk_maps_combine_in_any_grouping(tokenizers_dir):
    path = os.path.join(tokenizers_dir, FILES[0])
    whole_text, counter = Tokenizer.from_file(path), TokenCounter(path)

    def grouped(maps, draw):
        if len(maps) == 1:
            return maps[0]
        cut = draw.randrange(1, len(maps))
        return counter.join(grouped(maps[:cut], draw), grouped(maps[cut:], draw))

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.text(alphabet=st.sampled_from("stmdrevlaSL''  .,_1\n\té’"), min_size=1, max_size=12), min_size=1, max_size=12), st.randoms(use_true_random=False))
    def check(parts, draw):
        text = "".join(parts)
        want = len(whole_text.encode(text, add_special_tokens=False).ids)
        for whole in (grouped([counter.chunk(p) for p in parts], draw), counter.combine([counter.chunk(p) for p in parts])):
            state, count = counter.apply(whole, BETWEEN)
            assert count + counter.end(state) == want
        state, count = counter.read(BETWEEN, text)                                 # symbol by symbol, without the split pattern
        assert count + counter.end(state) == want

    check()


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize("length", [1024, 4096])
def test_regular_words_keep_their_own_ids(tokenizers_dir, name, length):
    path, pair = os.path.join(tokenizers_dir, name), regular_words(length)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer(path).each(pair)] == [library(path, w) for w in pair]


def test_counts_of_odd_documents(odd_documents, no_documents, tokenizers_dir):
    path = os.path.join(tokenizers_dir, FILES[0])
    got = sorted(map(tuple, count_tokens(odd_documents, path).collect()), key=repr)
    rows = [(r.doc_id, len((r.text or "").encode()), len(library(path, r.text))) for r in odd_documents.collect()]
    assert got == sorted(((i, b, n, n > 2048) for i, b, n in rows), key=repr)
    assert count_tokens(no_documents, path).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), min_size=1, max_size=300), st.floats(0, 1))
def test_blocks_return_what_was_packed(ids, share):
    ids = np.array(ids, np.uint32)
    assert (unpack_block(b"??" + pack_block(ids, share) + b"??", 2, len(ids)) == ids).all()


def test_any_range_of_a_file_reads_alone():
    texts = [np.arange(i, 3 * i, dtype="<u4").tobytes() for i in range(1, 60)]
    file, ids = TokenFile(encode_file(list(range(59)), texts, block=64)), np.frombuffer(b"".join(texts), "<u4")
    for a, b in [(0, 0), (0, 1), (63, 65), (64, 128), (500, 1700), (0, len(ids)), (len(ids) - 1, len(ids) + 9)]:
        assert (file.read(a, b) == ids[a:b]).all()


def test_token_files_hold_all_documents_in_order(spark, odd_documents, no_documents, tokenizers_dir):
    path, folder = os.path.join(tokenizers_dir, FILES[0]), work_folder(spark, "tokens")
    files = stored(write_token_files(odd_documents, path, f"{folder}/files", ids_per_file=5000), f"{folder}/list")
    assert files.count() > 1
    got = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted(r.doc_id for r in odd_documents.collect() if r.doc_id is not None)
    start = 0
    for r in got:
        ids = np.array([*library(path, ODD[r.doc_id]), 1], "<u4").tobytes()
        assert (r.start, r.n_tokens, r.ids_crc32, bytes(r.ids)) == (start, len(ids) // 4, zlib.crc32(ids), ids)
        start += r.n_tokens
    none = stored(write_token_files(no_documents, path, f"{folder}/none"), f"{folder}/no-list")
    assert read_token_files(none).count() == 0


def test_packed_windows_hold_every_id_once(spark, odd_documents, no_documents, tokenizers_dir):
    path = os.path.join(tokenizers_dir, FILES[1])
    docs = spark.createDataFrame([(100 + i, words(i, 5 + i * 7 % 400)) for i in range(300)], "doc_id long, text string")
    docs = docs.union(odd_documents.select("doc_id", "text").where("doc_id IS NOT NULL AND doc_id != 7"))
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, path).collect():
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
        pieces[r.doc_id].append((r.start, r.length, bytes(r.ids), r.doc_tokens))
        windows[r.sequence_id].append((r.offset, r.length))
    for doc in docs.collect():
        parts = sorted(pieces.pop(doc.doc_id))
        assert b"".join(p[2] for p in parts) == np.array([*library(path, doc.text), 0], "<u4").tobytes()
        assert [p[0] for p in parts] == np.cumsum([0, *(p[1] for p in parts)])[:-1].tolist() and parts[0][3] == sum(p[1] for p in parts)
    assert not pieces
    for parts in windows.values():
        parts.sort()
        assert [p[0] for p in parts] == np.cumsum([0, *(p[1] for p in parts)])[:-1].tolist() and sum(p[1] for p in parts) <= 1024
    assert sum(p[1] for w in windows.values() for p in w) > 0.93 * 1024 * len(windows)
    assert pack_documents(no_documents, path).count() == 0


def test_each_piece_takes_the_level_with_the_least_sum_of_squares():
    packer, rng = Packer(24), np.random.default_rng(0)
    for size in rng.integers(1, 24, 400):
        def after(h):
            levels = packer.levels.copy()
            levels[h] -= h > 0
            levels[h + size] += h + size < 24
            return (levels[1:24] ** 2).sum()
        best = min(after(h) for h in range(25 - size) if h == 0 or packer.levels[h])
        packer.place(int(size))
        assert (packer.levels[1:24] ** 2).sum() == best
