"""Merkle manifest of a dataset: one digest that fixes every row, and a short proof for each.

Rows are the leaves of one binary tree per group; the groups' roots, in order, are the leaves
of a tree on top.  Of every tree only the leaves and each ``stride``-th level are stored.  A
proof needs the levels in between too: the aligned subtree below a stored node is computed
again from its stored descendants, gives them their siblings, and is dropped.  So storage
stays close to the leaves alone, and no task ever holds more than ``2**stride`` nodes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ventwise.llm.storage import numbered, stored, work_folder

NODE = "tree long, position long, size long, digest string"
PATH = "array<struct<left string, right string>>"


def digest_fields(*fields: Column | str) -> Column:
    """SHA-256, in hex, of all fields in a row: ``-`` for null, else byte length, colon and text."""
    cells = []
    for field in fields:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        cells.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*cells), 256)


def subtree(digests: list[str], height: int) -> list[list[str]]:
    """All levels above some neighbouring nodes; a last node without a partner is hashed alone."""
    levels = [digests]
    for _ in range(height):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i:i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def _height(size: int, stride: int) -> int:
    """Levels from nodes of a tree with ``size`` of them up to the next stored ones."""
    return min(stride, (size - 1).bit_length())


def _parents(table: pa.Table, stride: int) -> pa.Table:
    table = table.sort_by("position")
    tree, position, size = (table[c][0].as_py() for c in ("tree", "position", "size"))
    top = subtree(table["digest"].to_pylist(), _height(size, stride))[-1]
    return pa.table({"tree": [tree], "position": [position >> stride], "size": [-(-size >> stride)], "digest": top})


def stored_levels(leaves: DataFrame, stride: int, folder: str) -> list[DataFrame]:
    """The leaves and every ``stride``-th level above them, up to one node a tree."""
    levels = [leaves]
    while (levels[-1].agg(F.max("size")).first()[0] or 1) > 1:
        group = levels[-1].select("tree", "position", "size", "digest").groupBy("tree", F.shiftright("position", stride))
        levels.append(stored(group.applyInArrow(lambda table: _parents(table, stride), NODE), f"{folder}/{len(levels)}"))
    return levels


def _paths(digests: list[str], height: int) -> pa.Array:
    """Per node its siblings in the ``height`` levels above it, lowest first."""
    levels = subtree(digests, height)[:height]
    first = np.cumsum([0, *map(len, levels)])
    at = np.arange(len(digests))[:, None] >> np.arange(height)
    beside, known = at ^ 1, (at ^ 1) < np.array([len(x) for x in levels], np.int64)
    nodes = pa.array([d for level in levels for d in level], pa.string())
    pick = lambda wanted: nodes.take(pa.array((beside + first[:-1]).ravel(), mask=~(wanted & known).ravel()))
    pairs = pa.StructArray.from_arrays([pick(at & 1 == 1), pick(at & 1 == 0)], ["left", "right"])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(digests) + 1) * height, pa.int32()), pairs)


def _hand_down(nodes: pa.Table, above: pa.Table, stride: int) -> pa.Table:
    """Nodes of one aligned subtree with their whole paths: their own siblings, then those of the node above."""
    nodes = nodes.sort_by("position").combine_chunks()
    height = _height(nodes["size"][0].as_py(), stride)
    own, upper = _paths(nodes["digest"].to_pylist(), height), above["path"].combine_chunks().flatten()
    n, more = len(nodes), len(upper)
    order = np.concatenate([np.arange(n * height).reshape(n, height), np.broadcast_to(n * height + np.arange(more), (n, more))], axis=1)
    path = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * (height + more), pa.int32()), pa.concat_arrays([own.flatten(), upper]).take(pa.array(order.ravel())))
    nodes = nodes.append_column("path", path)
    for name in ("subroot", "root"):
        nodes = nodes.append_column(name, pa.array([above[name][0].as_py()] * n, pa.string()))
    return nodes


def _proofs(levels: list[DataFrame], tops: DataFrame, stride: int, folder: str) -> DataFrame:
    """Paths of all leaves, from those of the trees' highest nodes in ``tops``."""
    above = tops.select("tree", F.lit(0).cast("long").alias("up"), "path", "subroot", "root")
    for number in reversed(range(len(levels) - 1)):
        level = levels[number]
        schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in level.schema)}, path {PATH}, subroot string, root string"
        found = level.groupBy("tree", F.shiftright("position", stride)).cogroup(above.groupBy("tree", "up")) \
            .applyInArrow(lambda nodes, up: _hand_down(nodes, up, stride), schema)
        if not number:
            return found
        above = stored(found, f"{folder}/paths-{number}").select("tree", F.col("position").alias("up"), "path", "subroot", "root")
    # Every tree is a single node.
    return levels[0].join(above.drop("up"), "tree")


def merkle_proofs(rows: DataFrame, group_col: str, order_col: str, leaf_col: str = "leaf", stride: int = 8) -> DataFrame:
    """Add to every row its place in the manifest and the proof that it belongs there.

    ``leaf_col`` holds the rows' digests in hex.  Within a group leaves stand in ascending
    ``order_col``, equal ones by digest; groups ascend too, null first in both.  Added are
    ``subroot`` (the group's root), ``root``, and ``path``: from the leaf upwards, the sibling
    to the left or right of each node, both null where it has none.  Columns of those names
    are replaced.  Repeated rows are leaves each; an empty table has no rows and no root.
    """
    folder = work_folder(rows.sparkSession, "manifest")
    rows = rows.drop("subroot", "root", "path")
    inner = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(rows.columns)]          # names that no node column has
    group, order, leaf = (f"c{rows.columns.index(c)}" for c in (group_col, order_col, leaf_col))
    placed = numbered(rows.select(*inner), group, order, leaf, folder=f"{folder}/sorted")
    trees = stored(placed.groupBy(group).agg(F.min("number").alias("tree"), F.count("*").alias("size")).withColumnRenamed(group, "of"), f"{folder}/trees")
    leaves = placed.join(trees, F.col(group).eqNullSafe(F.col("of"))).withColumn("position", F.col("number") - F.col("tree")).withColumn("digest", F.col(leaf)).drop("of", "number", leaf)
    levels = stored_levels(stored(leaves, f"{folder}/0"), stride, folder)

    # The groups' roots are the leaves of one more tree.
    tops = numbered(levels[-1].select(F.col("tree").alias("of"), "digest"), "of", folder=f"{folder}/groups", name="position")
    tops = stored(tops.withColumns({"tree": F.lit(0).cast("long"), "size": F.lit(trees.count())}), f"{folder}/top-0")
    upper = stored_levels(tops, stride, f"{folder}/top")
    root = upper[-1].select("tree", F.array().cast(PATH).alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    groups = _proofs(upper, root, stride, f"{folder}/top").select(F.col("of").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    back = [F.col("digest" if f"c{i}" == leaf else f"c{i}").alias(c) for i, c in enumerate(rows.columns)]
    return _proofs(levels, stored(groups, f"{folder}/group-paths"), stride, folder).select(*back, "subroot", "root", "path")


def fold(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a leaf and its path lead to."""
    beside = lambda side: F.coalesce(side, F.lit(""))
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(beside(step["left"]), node, beside(step["right"])), 256))


def path_digest(path: Column | str = "path") -> Column:
    """SHA-256 of all siblings of a path in a row."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda step: F.coalesce(step["left"], step["right"], F.lit("")))), 256)
