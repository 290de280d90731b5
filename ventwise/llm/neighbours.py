"""Approximate nearest neighbours by learned partitions.

On a bounded sample, the neighbour graph is cut into balanced partitions with few links
between them, and a small classifier learns which partitions a vector's neighbours lie in.
Every vector is indexed in its most probable partition; a query visits its most probable
ones and ranks what it finds there by exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ventwise.llm.storage import drawn, stored, work_folder


class Router(NamedTuple):
    """One hidden layer that gives each partition's log-odds."""

    mean: np.ndarray
    scale: float
    hidden: np.ndarray
    out: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        x = np.column_stack([(x - self.mean) / self.scale, np.ones(len(x))])
        return np.column_stack([np.maximum(0, x @ self.hidden), np.ones(len(x))]) @ self.out


def nearest_in_sample(x: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of each row."""
    norm, out = (x * x).sum(axis=1), np.empty((len(x), k), np.int64)
    for i in range(0, len(x), 512):
        far = norm[None, :] - 2 * x[i:i + 512] @ x.T
        far[np.arange(len(far)), np.arange(i, i + len(far))] = np.inf
        out[i:i + 512] = np.argpartition(far, k - 1, axis=1)[:, :k]
    return out


def balanced_partition(x: np.ndarray, near: np.ndarray, parts: int, rounds: int = 12, slack: float = 0.1) -> np.ndarray:
    """Partition of the neighbour graph: halves along main directions, then moves towards the
    partition most neighbours are in, as long as it has room."""
    label, groups = np.zeros(len(x), np.int64), [np.arange(len(x))]
    while len(groups) < parts:
        halves = []
        for g in groups:
            y = x[g] - x[g].mean(axis=0)
            order = g[np.argsort(y @ np.linalg.eigh(y.T @ y)[1][:, -1], kind="stable")]
            halves += [order[:len(order) // 2], order[len(order) // 2:]]
        groups = halves
    for i, g in enumerate(groups):
        label[g] = i
    most, size = int(np.ceil((1 + slack) * len(x) / parts)), np.bincount(label, minlength=parts)
    ends = np.argsort(near.ravel(), kind="stable")
    back = np.split(ends // near.shape[1], np.searchsorted(near.ravel()[ends], np.arange(1, len(x))))
    for _ in range(rounds):
        moved = 0
        for i in np.random.default_rng(0).permutation(len(x)):
            votes = np.bincount(label[np.concatenate([near[i], back[i]])], minlength=parts)
            votes[(size >= most) & (np.arange(parts) != label[i])] = -1
            to = int(votes.argmax())
            if votes[to] > votes[label[i]]:
                size[label[i]] -= 1
                size[to] += 1
                label[i] = to
                moved += 1
        if moved < len(x) // 200:
            break
    return label


def learn_router(x: np.ndarray, parts: int, k: int = 10, width: int = 128, epochs: int = 30) -> Router:
    """Fit the classifier to the share of each row's neighbours, and of itself, in every partition."""
    k = min(k, len(x) - 1)
    mean, scale, rng = x.mean(axis=0), float(x.std()) or 1.0, np.random.default_rng(0)
    if parts == 1 or k < 1:
        return Router(mean, scale, np.zeros((x.shape[1] + 1, 1)), np.zeros((2, parts)))
    near = nearest_in_sample(x, k)
    label = balanced_partition(x, near, parts)
    target = np.zeros((len(x), parts))
    np.add.at(target, (np.repeat(np.arange(len(x)), k + 1), label[np.column_stack([near, np.arange(len(x))])].ravel()), 1 / (k + 1))
    inputs = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    weights = [rng.normal(0, np.sqrt(2 / inputs.shape[1]), (inputs.shape[1], width)), rng.normal(0, 0.01, (width + 1, parts))]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        order = rng.permutation(len(x))
        for i in range(0, len(x), 256):
            at, step = order[i:i + 256], step + 1
            hidden = np.column_stack([np.maximum(0, inputs[at] @ weights[0]), np.ones(len(at))])
            odds = hidden @ weights[1]
            odds = np.exp(odds - odds.max(axis=1, keepdims=True))
            error = (odds / odds.sum(axis=1, keepdims=True) - target[at]) / len(at)
            slopes = inputs[at].T @ ((error @ weights[1][:-1].T) * (hidden[:, :-1] > 0)), hidden.T @ error
            for j, slope in enumerate(slopes):            # Adam, with a rate that falls to zero
                first[j] = 0.9 * first[j] + 0.1 * slope
                second[j] = 0.999 * second[j] + 0.001 * slope * slope
                weights[j] -= 0.005 * (1 - epoch / epochs) * (first[j] / (1 - 0.9 ** step)) / (np.sqrt(second[j] / (1 - 0.999 ** step)) + 1e-9)
    return Router(mean, scale, *weights)


def visits_needed(router: Router, asked: np.ndarray, x: np.ndarray, recall: float, k: int = 10) -> int:
    """Partitions to visit so that queries the router was not fitted to find a share ``recall`` of their neighbours in ``x``."""
    home, order = router.scores(x).argmax(axis=1), np.argsort(-router.scores(asked), axis=1, kind="stable")
    turn = np.argsort(order, axis=1)                      # when each partition is visited
    near = np.argpartition((x * x).sum(axis=1) - 2 * asked @ x.T, min(k, len(x)) - 1, axis=1)[:, :k]
    return 1 + int(np.quantile(np.take_along_axis(turn, home[near], axis=1), recall, method="higher"))


def rank_block(queries: tuple[np.ndarray, np.ndarray], ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Exact ``k`` nearest of a block for some queries at a time; ties go to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    norm = (vectors * vectors).sum(axis=1)
    own, asked = queries
    for i in range(0, len(own), 256):
        q = asked[i:i + 256]
        far = (q * q).sum(axis=1)[:, None] + norm - 2 * q @ vectors.T
        far[own[i:i + 256, None] == ids] = np.inf
        cut = np.partition(far, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        out = []
        for row, limit in enumerate(cut):
            slack = 1e-9 * (norm.max() + (q[row] @ q[row])) if np.isfinite(limit) else 0
            at = np.flatnonzero(far[row] <= limit + slack)
            at = at[own[i + row] != ids[at]]
            exact = np.sqrt(((vectors[at] - q[row]) ** 2).sum(axis=1))
            best = np.argsort(exact, kind="stable")[:k]   # ids ascend already
            out.append((np.full(len(best), own[i + row]), ids[at[best]], exact[best]))
        yield tuple(np.concatenate(x) for x in zip(*out))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                       sample_rows: int = 8_192, rows_per_part: int = 256, most_parts: int = 64, recall: float = 0.95, block_rows: int = 8_192) -> DataFrame:
    """The ``k`` nearest other vectors found for every row that the column ``is_query`` marks.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the Euclidean
    distance in double precision; ties go to the smaller id.  The router is fitted to about
    ``sample_rows`` rows; all rows are indexed.  An eighth of the sample is kept apart to learn
    how many partitions a query has to visit for the wanted ``recall``: few where vectors form
    clusters, most where they have no structure.  It visits more until they hold twice ``k``.  A partition is searched in blocks
    of about ``block_rows``, so a crowd of equal vectors spreads over many tasks.

    Null and zero vectors, and those with a null or non-finite component or a length other than
    most have, take no part.  Rows without an id are left out; repeated rows are candidates each,
    except for a query of the same id.
    """
    spark, folder = vectors.sparkSession, work_folder(vectors.sparkSession, "neighbours")
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.col("v").isNotNull()).where(~bad & F.exists("v", lambda x: x != 0))
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").head(1)
    result = f"query_id long, rank int, {id_col} long, score double"
    if not lengths:
        return spark.createDataFrame([], result)
    width, total = lengths[0]
    rows = rows.where(F.size("v") == width)
    parts = min(most_parts, 1 << max(0, (total // rows_per_part).bit_length() - 1))
    draw = drawn(F.xxhash64("id"), sample_rows / total)

    def fit(table: pa.Table) -> pa.Table:
        x = np.array(table.sort_by("id")["v"].combine_chunks().flatten()).reshape(-1, width)
        x = np.random.default_rng(0).permutation(np.unique(x, axis=0))
        apart = min(1024, len(x) // 8)
        router = learn_router(x[apart:], parts)
        visits = visits_needed(router, x[:apart], x[apart:], recall) if apart else parts
        return pa.table({"w": [np.asarray(w, np.float64).tobytes() for w in (*router, visits)]})

    fitted = [np.frombuffer(r.w) for r in rows.where(draw).select("id", "v", F.lit(0).alias("all")).groupBy("all").applyInArrow(fit, "w binary").collect()] or \
        [np.zeros(width), np.ones(1), np.zeros(width + 1), np.zeros(2 * parts), np.full(1, parts)]
    router = Router(fitted[0], float(fitted[1][0]), fitted[2].reshape(width + 1, -1), fitted[3].reshape(-1, parts))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                order = np.argsort(-router.scores(x), axis=1, kind="stable").astype(np.int32)
                yield batch.append_column("parts", pa.array(list(order), pa.list_(pa.int32())))

    routed = stored(rows.mapInArrow(route, "id long, v array<double>, asks boolean, parts array<int>"), f"{folder}/routed")
    sizes = {r.part: r["count"] for r in routed.groupBy(F.col("parts")[0].alias("part")).count().collect()}      # most_parts rows at most
    size = F.array(*(F.lit(sizes.get(p, 0)) for p in range(parts)))
    blocks = F.array(*(F.lit(-(-sizes.get(p, 0) // block_rows)) for p in range(parts)))
    held = F.aggregate("parts", F.struct(F.lit(0).cast("long").alias("rows"), F.lit(0).alias("n")), lambda a, p: F.when((a.n < int(fitted[4][0])) | (a.rows < 2 * k + 1), F.struct((a.rows + size[p]).cast("long").alias("rows"), (a.n + 1).alias("n"))).otherwise(a))
    asked = routed.where("asks").select("id", "v", F.explode(F.slice("parts", 1, held["n"])).alias("part")).where(blocks[F.col("part")] > 0) \
        .select("part", F.explode(F.sequence(F.lit(0), blocks[F.col("part")] - 1)).alias("block"), "id", "v", F.lit(True).alias("asks"))
    stock = routed.select(F.col("parts")[0].alias("part"), "id", "v").select("part", F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), blocks[F.col("part")]).cast("int").alias("block"), "id", "v", F.lit(False).alias("asks"))

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, x = table["id"].to_numpy(), table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        found = list(rank_block((ids[asks], x[asks]), ids[~asks], x[~asks], k)) if asks.any() and not asks.all() else []
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))

    found = asked.union(stock).groupBy("part", "block").applyInArrow(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
