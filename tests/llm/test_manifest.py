"""Merkle manifests against trees built whole in plain Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from ventwise.llm.jobs import dataset_manifest
from ventwise.llm.manifest import digest_fields, fold, merkle_proofs
from ventwise.llm.storage import work_folder

sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def tree(nodes):
    """Root, and per leaf its siblings as (left, right), lowest first."""
    paths = [[] for _ in nodes]
    at, level = list(range(len(nodes))), nodes
    while len(level) > 1:
        for path, i in zip(paths, at):
            path.append((level[i - 1], None) if i % 2 else (None, level[i + 1] if i + 1 < len(level) else None))
        at, level = [i // 2 for i in at], [sha("".join(level[i:i + 2])) for i in range(0, len(level), 2)]
    return level[0], paths


def leaf(row, **changes):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in ({**row, **changes}[c] for c in FIELDS)))


@pytest.fixture
def documents(spark):
    sizes = {"de": 150, None: 9, "en": 33, "fr": 1, "": 4}
    rows = [(i * 37 % 1009, None if i % 5 == 0 else f"s{i % 3}", lang, None if i % 4 == 0 else i, [None, "", "é:1", f"text {i}"][i % 4])
            for i, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    return spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string").repartition(5)


def expected(rows):
    order = lambda x: (x is not None, (x or "").encode())
    groups = {}
    for r in sorted(rows, key=lambda r: r["doc_id"]):
        groups.setdefault(r["lang"], []).append(r)
    trees = {lang: tree([leaf(r) for r in groups[lang]]) for lang in sorted(groups, key=order)}
    root, upper = tree([t[0] for t in trees.values()])
    for (lang, (subroot, paths)), above in zip(trees.items(), upper):
        for r, path in zip(groups[lang], paths):
            yield r, subroot, root, path + above


@pytest.mark.parametrize("stride", [1, 3, 8])
def test_every_row_gets_its_path_to_the_root(documents, stride):
    leaves = documents.withColumn("leaf", digest_fields(*FIELDS)).withColumn("size", F.lit("own")).withColumn("tree", F.lit(1))
    got = {r.doc_id: r for r in merkle_proofs(leaves, "lang", "doc_id", stride=stride).withColumn("folded", fold("leaf")).collect()}
    want = list(expected([r.asDict() for r in documents.collect()]))
    assert len(got) == len(want) == 197
    for row, subroot, root, path in want:
        r = got[row["doc_id"]]
        assert (r.leaf, r.subroot, r.root, r.folded, r["size"], r.tree) == (leaf(row), subroot, root, root, "own", 1)
        assert [(s.left, s.right) for s in r.path] == path


def test_tampered_rows_fail_and_all_others_verify(spark, documents):
    folder = work_folder(spark, "tables")
    documents.write.parquet(f"{folder}/documents.parquet")
    got = {r.doc_id: r for r in dataset_manifest(spark, folder).collect()}
    for row, subroot, root, path in expected([r.asDict() for r in documents.collect()]):
        r = got[row["doc_id"]]
        changed = zlib.crc32(str(r.doc_id).encode()) % 7 == 0 and row["n_chars"] is not None
        folded = leaf(row, n_chars=row["n_chars"] + 1) if changed else leaf(row)
        for left, right in path:
            folded = sha((left or "") + folded + (right or ""))
        assert (r.leaf, r.subroot, r.root, r.folded_root, r.verified) == (leaf(row), subroot, root, folded, not changed)
        assert r.proof_sha256 == sha("".join(left or right or "" for left, right in path))


def test_single_repeated_and_missing_rows(spark, odd_documents, no_documents):
    one = merkle_proofs(spark.createDataFrame([("x", 1, "aa")], "g string, i int, leaf string"), "g", "i").first()
    assert (one.subroot, one.root, one.path) == ("aa", "aa", [])
    odd = merkle_proofs(odd_documents.withColumn("leaf", digest_fields("doc_id", "text")), "key", "doc_id").withColumn("folded", fold("leaf")).collect()
    assert len(odd) == odd_documents.count() and {r.folded for r in odd} == {r.root for r in odd} and len({r.root for r in odd}) == 1
    assert merkle_proofs(no_documents.withColumn("leaf", F.lit("")), "key", "doc_id").count() == 0
