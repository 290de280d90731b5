"""Quality classifier: logistic regression over hashed word n-grams.

Weights are learned with follow-the-regularized-leader updates, one labelled document at a
time, on a bounded sample; scoring is a sparse dot product per text and needs no shuffle.

Words are runs of letters, digits or one kind of mark.  A word that repeats one just before
it is read as a repeat sign, so that repetition looks alike in any vocabulary, and every
word also counts by its shape (case and length), which unseen words share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventwise.llm.storage import drawn
from ventwise.llm.words import SPACE, mix, span_hashes, text_slices

# Byte classes: 0 white space, 1 upper case, 2 lower case and all non-ASCII letters, 3 digit; every other mark is its own.
KIND = np.arange(4, 260, dtype=np.int16)
KIND[SPACE] = 0
KIND[ord("A"):ord("Z") + 1] = 1
KIND[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = 2
KIND[ord("0"):ord("9") + 1] = 3
REPEAT = np.uint64(0x5BD1E995)
BLOCK = 1 << 18                                          # bytes of text worked on at a time; their arrays take about 60 times as much


def hashed_ngrams(data: np.ndarray, offsets: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers below ``2**bits`` of all texts' words, word pairs and shapes, with their row numbers."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    kind = KIND[data]
    group = np.where(kind == 1, 2, kind)                  # a word may mix cases
    edge = np.ones(len(data), bool)
    edge[1:] = group[1:] != group[:-1]
    edge[offsets[:-1][offsets[:-1] < len(data)]] = True
    bounds = np.append(np.flatnonzero(edge), len(data))
    keep = group[bounds[:-1]] != 0
    starts, ends = bounds[:-1][keep], bounds[1:][keep]
    row = np.searchsorted(offsets, starts, "right") - 1
    word = span_hashes(data, starts, ends)
    upper = np.zeros(len(data) + 1, np.int32)
    np.cumsum(kind == 1, out=upper[1:])
    shape = mix((group[starts].astype(np.int64) * 64 + np.minimum(ends - starts, 15) * 4 + np.minimum(upper[ends] - upper[starts], 3)).astype(np.uint64) + REPEAT)
    again = np.zeros(len(word), bool)
    for back in (1, 2):                                   # also across a mark between the two
        again[back:] |= (word[back:] == word[:-back]) & (row[back:] == row[:-back])
    word[again] = REPEAT
    both = row[1:] == row[:-1]
    pairs = mix(word[:-1] * np.uint64(3) + word[1:])[both]
    shapes = mix(shape[:-1] * np.uint64(5) + shape[1:])[both]
    features = np.concatenate([word, pairs, shape, shapes]) >> np.uint64(64 - bits)
    return features.astype(np.int64), np.concatenate([row, row[1:][both], row, row[1:][both]])


def learn(texts: list[np.ndarray], labels: np.ndarray, bits: int, epochs: int, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.02, l2: float = 0.5) -> np.ndarray:
    """Weights after follow-the-regularized-leader updates over the texts' feature numbers; the last weight is the bias."""
    z, n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)

    def weights(at):
        sign = np.sign(z[at])
        return np.where(np.abs(z[at]) <= l1, 0.0, -(z[at] - sign * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(0)
    sparse = [np.unique(f, return_counts=True) for f in texts]
    for _ in range(epochs):
        for i in order.permutation(len(texts)):
            at, count = sparse[i]
            value = np.append(count / np.sqrt(max(1, len(texts[i]))), 1.0)
            at = np.append(at, 1 << bits)
            w = weights(at)
            step = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - labels[i]) * value
            sigma = (np.sqrt(n[at] + step * step) - np.sqrt(n[at])) / alpha
            z[at] += step - sigma * w
            n[at] += step * step
    return weights(np.arange(len(z))).astype(np.float32)


def train_quality(labelled: DataFrame, bits: int = 18, most_rows: int = 16_000, shards: int = 4, epochs: int = 2,
                  text_col: str = "text", label_col: str = "label", key_col: str = "doc_id") -> np.ndarray:
    """Learn weights from rows with a 0/1 label.

    At most about ``most_rows`` rows are used, drawn by a hash of their key, so the same rows
    serve every run.  They are split into ``shards`` that learn apart; the weights' mean is
    the model.  Rows with a null label are ignored; without any labelled row the weights are
    zero and every score is 0.5.
    """
    rows = labelled.where(F.col(label_col).isNotNull()).select(F.xxhash64(F.col(key_col)).alias("draw"), F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label"))
    total = rows.count()
    rows = rows.where(drawn("draw", most_rows / max(1, total)))

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("draw").combine_chunks()
        texts = []
        for first, end, data, offsets in text_slices(table["text"].combine_chunks(), BLOCK):
            features, row = hashed_ngrams(data, offsets, bits)
            order = np.argsort(row, kind="stable")
            texts += np.split(features[order].astype(np.int32), np.searchsorted(row[order], np.arange(1, end - first)))
        return pa.table({"weights": pa.array([learn(texts, table["label"].to_numpy(), bits, epochs).tobytes()], pa.binary())})

    shard = F.pmod(F.shiftright("draw", 24), F.lit(shards)).alias("shard")
    models = rows.select(shard, "*").groupBy("shard").applyInArrow(fit, "weights binary").collect()     # one model per shard
    if total and not models:
        raise RuntimeError("no labelled row was drawn to learn from")
    return np.mean([np.frombuffer(m.weights, np.float32) for m in models], axis=0) if models else np.zeros((1 << bits) + 1, np.float32)


def text_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The chance, 0 to 1, that each whole text has label 1."""
    bits, logits = len(weights).bit_length() - 1, [np.empty(0)]
    for first, end, data, offsets in text_slices(texts, BLOCK):
        features, row = hashed_ngrams(data, offsets, bits)
        size = np.maximum(1, np.bincount(row, minlength=end - first))
        logits.append(np.bincount(row, weights[features], end - first) / np.sqrt(size) + weights[-1])
    return 1 / (1 + np.exp(-np.clip(np.concatenate(logits), -30, 30)))


def score_quality(documents: DataFrame, weights: np.ndarray, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col``: the chance, 0 to 1, that a whole text has label 1.

    Null and empty texts get the score of the bias alone.  All input columns stay; one that
    is named like the score is replaced.
    """
    model = documents.sparkSession.sparkContext.broadcast(np.asarray(weights, np.float32))   # fixed size: 2**bits + 1
    kept = documents.drop(score_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(text_scores(batch.column(at), model.value))], [*names, score_col])

    names = kept.columns
    at = names.index(text_col)
    return kept.mapInArrow(score, kept.withColumn(score_col, F.lit(0.0)).schema)
