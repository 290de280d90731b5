"""Quality scores, shards, archives, vector search and the whole pipeline."""

from __future__ import annotations

import base64
import hashlib
import os
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_rows import words
from ventwise.llm.archives import read_archives, record, write_archives
from ventwise.llm.neighbours import nearest_neighbours
from ventwise.llm.quality import score_quality, text_scores, train_quality
from ventwise.llm.sharding import shard_documents
from ventwise.llm.storage import drawn, numbered, stored, work_folder


def test_classifier_tells_unseen_texts_apart(spark, odd_documents, no_documents):
    junk = [lambda t: t.upper().replace(" ", "!! "), lambda t: " ".join(w for w in t.split()[:9] for _ in range(12)), lambda t: t.replace(" ", " | ")]
    rows = [(i, junk[i // 4 % 3](words(i, 120)) if i % 4 == 0 else words(i, 120) + ".", int(i % 4 > 0)) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = train_quality(docs.where("doc_id < 800"), shards=2)
    held = score_quality(docs.where("doc_id >= 800"), weights).collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in held]) > 0.97
    odd = score_quality(odd_documents, weights)
    assert odd.columns[-1] == "score" and odd.count() == odd.where("score BETWEEN 0 AND 1").count() == odd_documents.count()
    assert score_quality(no_documents, weights).count() == 0
    assert not train_quality(docs.where("false")).any()


def test_scoring_many_texts_takes_little_memory():
    texts, weights = pa.array([words(i, 200) for i in range(4000)]), np.zeros((1 << 18) + 1, np.float32)
    tracemalloc.start()
    scores = text_scores(texts, weights)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(scores) == 4000 and (scores == 0.5).all()
    assert texts.nbytes > 4_000_000 and peak < 30_000_000


def test_a_tiny_share_of_all_hashes_still_draws_its_rows(spark):
    share, rows = 16_000 / 1e11, spark.range(-1000, 1000).select((F.col("id") * (1 << 31)).alias("hashed"))      # hashes near zero
    assert rows.where(drawn("hashed", share)).count() == int(share * (1 << 62)) // (1 << 31) + 1
    assert rows.where(drawn("hashed", 2.0)).count() == 2000


def test_numbers_have_no_gaps_and_follow_the_order(spark):
    rows = spark.range(3000).select(F.pmod(F.xxhash64("id"), F.lit(50)).alias("a"), "id").repartition(7)
    got = numbered(rows, "a", F.desc("id"), folder=work_folder(spark, "order")).collect()
    assert [(r.a, r.id) for r in sorted(got, key=lambda r: r.number)] == sorted(((r.a, r.id) for r in got), key=lambda x: (x[0], -x[1]))
    assert sorted(r.number for r in got) == list(range(3000))


def test_shards_are_even_and_stable(spark, odd_documents, no_documents):
    docs = spark.range(5003).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    before = {r.doc_id: r for r in shard_documents(docs).collect()}
    assert len(before) == 5003 and set(Counter(r.shard for r in before.values()).values()) == {625, 626}
    for shard in range(8):
        assert sorted(r.slot for r in before.values() if r.shard == shard) == list(range(625 + (shard < 3)))
    assert {(r["size"], r.text_crc32) for r in before.values()} == {(3, docs.select(F.crc32("text")).first()[0])}
    grown = {r.doc_id: r.shard for r in shard_documents(docs, shards=9).collect()}
    more = {r.doc_id: r.shard for r in shard_documents(docs.union(docs.selectExpr("doc_id + 9999", "text").limit(50))).collect()}
    assert sum(before[i].shard != grown[i] for i in before) < 0.4 * 5003           # a plain remainder would move 8 of 9
    assert sum(before[i].shard != more[i] for i in before) < 0.05 * 5003
    odd = shard_documents(odd_documents).collect()
    assert len({(r.shard, r.slot) for r in odd}) == odd_documents.count()
    assert shard_documents(no_documents).count() == 0


@pytest.mark.parametrize("split_bytes", [1 << 24, 4096])
def test_archives_return_every_page_despite_records_inside_pages(spark, split_bytes):
    inner = record(3, "http://inside", b"an old page", None, "2020-01-01T00:00:00Z").decode()
    htmls = [None, "", "same", "same", inner, "x" + inner * 3 + "WARC/1.1\r\nContent-Length: 5\r\n\r\n", "WARC/1.1\r\n", "y" * 30_000, "é\r\n\r\n"] + [words(i, i) + inner for i in range(120)]
    rows = [(i, f"http://e.org/{i}\r\nX: 1" if i % 5 else None, h, "z") for i, h in enumerate(htmls)] + [(None, "u", "same", "z"), (2, "u", "same", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    folder = work_folder(spark, "pages")
    files = stored(write_archives(pages, f"{folder}/files", file_bytes=20_000), f"{folder}/list")
    got = read_archives(files, split_bytes).collect()
    sha = lambda h: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()
    first = {}
    for i, _, h, _ in rows:
        first[h or ""] = min(first.get(h or "", i), i) if i is not None and first.get(h or "", i) is not None else first.get(h or "", i)
    want = [(i, "response", None, sha(h), (h or "").encode()) if first[h or ""] == i else (i, "revisit", first[h or ""], sha(h), None) for i, _, h, _ in rows]
    assert sorted(((r.page_id, r.record_type, r.refers_to, r.payload_digest, None if r.payload is None else bytes(r.payload)) for r in got), key=repr) == sorted(want, key=repr)
    none = stored(write_archives(pages.where("false"), f"{folder}/none"), f"{folder}/no-list")
    assert read_archives(none).count() == 0


def test_a_cut_archive_is_an_error(spark):
    folder = work_folder(spark, "cut")
    files = stored(write_archives(spark.createDataFrame([(1, "u", "page")], "page_id long, url string, html string"), f"{folder}/files"), f"{folder}/list")
    with pytest.raises(ValueError, match="do not lead to the end"):
        read_archives(files.withColumn("size", F.col("size") + 1))


def test_neighbours_are_exact_in_order_and_mostly_found(spark):
    rng = np.random.default_rng(0)
    x = (rng.normal(size=(30, 16))[rng.integers(0, 30, 3000)] + 0.3 * rng.normal(size=(3000, 16))).astype(np.float32)
    x[2000:2400] = x[0]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0] * 3]
    rows = [(i, [float(v) for v in r], 1) for i, r in enumerate(x)] + [(9000 + i * 100, v, 1) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id int")
    got = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 100 == 0, block_rows=150).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert sorted(got) == list(range(0, 3000, 100))
    found = 0
    for q, near in got.items():
        far = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(axis=1))
        far[q] = np.inf
        assert sorted(near) == list(range(1, 11))
        assert all(abs(far[i] - s) < 1e-12 for i, s in near.values())
        assert [near[k] for k in sorted(near)] == sorted(near.values(), key=lambda n: (n[1], n[0]))
        found += len({i for i, _ in near.values()} & set(np.lexsort((np.arange(3000), far))[:10].tolist()))
    assert found >= 0.9 * 10 * len(got)
    few = nearest_neighbours(table.where("vec_id < 5"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3, 4]
    assert nearest_neighbours(table.where("false"), F.lit(True)).count() == 0


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_every_stage_keeps_the_columns_of_documents(spark, table_set):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], table_set)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stored(stage(spark, before, folder), work_folder(spark, "stage"))
        assert after.schema == before.schema, name
        assert 0 < after.count() <= before.count(), name
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, before, folder)
    assert {r[0] for r in packed.select("doc_id").collect()} == {r[0] for r in before.select("doc_id").collect()}


def test_stages_take_odd_and_empty_documents(spark, odd_documents):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = odd_documents.selectExpr("doc_id", "text", "'en' lang", "key source", "length(text) n_chars", "id", "score")
    for part in (docs, docs.where("false")):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, part, folder)
            assert kept.columns == docs.columns and kept.count() <= part.count(), name
    near = [r.doc_id for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, folder).collect()]
    assert near.count(7) == 1 and 8 not in near and None in near


def test_stages_leave_the_documents_other_columns_alone(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    leak = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    texts = [words(i, 150) + "." for i in range(20)] + [f"{words(99, 80)} {leak} {words(98, 80)}"]
    docs = spark.createDataFrame([(i if i < 20 else None, t) for i, t in enumerate(texts)] + [(3, texts[3])], "doc_id long, text string") \
        .selectExpr("*", "'en' lang", "'s' source", "length(text) n_chars", "-1 copy_number", "-2 quality_score", "-3 N_Words", "-4 n_removed", "-5 text_key")
    own = docs.columns[5:]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and set(map(tuple, kept.select(*own).collect())) <= {(-1, -2, -3, -4, -5)}, name
    assert sorted(r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).collect()) == sorted([*range(20), 3])
