"""Draw the documents of a corpus whose word features look most like a target collection.

Words and word pairs fall into hashed buckets.  A bucket's gain is the log ratio of its share
in the target to its share in the corpus; a document's weight is the mean gain of its features,
and Gumbel noise on top turns the highest scores into a sample without replacement.

The corpus counts come from lines, not documents: line breaks separate words, so texts are cut
there, equal lines meet once, and a distinct line's features are counted once and multiplied
by its occurrences.  Only the word pairs that reach across a line break are counted per text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ventwise.llm.storage import numbered, stored, work_folder
from ventwise.llm.words import text_slices, word_spans

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
BETWEEN = np.ones(256, bool)                              # words are ASCII digits and letters and all other characters
BETWEEN[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False
ONE = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32)
STEP = ONE ^ ONE[0]                                       # what a byte changes in the running checksum
SHORT = 48


def crc_on(before: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of byte spans, each continued from the checksum of what stands before it."""
    now, at = ~before.astype(np.uint32), np.flatnonzero(ends > starts)
    place, stop = starts[at], np.minimum(ends, starts + SHORT)[at]
    while len(at):
        held = now[at]
        now[at] = STEP[(held ^ data[place]) & np.uint32(255)] ^ held >> np.uint32(8)
        more = place + 1 < stop
        at, place, stop = at[more], place[more] + 1, stop[more]
    now = ~now
    for i in np.flatnonzero(ends - starts > SHORT):
        now[i] = zlib.crc32(data[starts[i] + SHORT:ends[i]], int(now[i]))
    return now


class Words:
    """Words of some texts in a row and the checksums of their features."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = LOWER[data]
        self.starts, self.ends, self.first = word_spans(self.data, offsets, BETWEEN)
        self.row = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        self.pairs = np.flatnonzero(self.row[1:] == self.row[:-1])

    def single(self) -> np.ndarray:
        return crc_on(np.zeros(len(self.starts), np.uint32), self.data, self.starts, self.ends)

    def paired(self, at: np.ndarray, single: np.ndarray) -> np.ndarray:
        """Checksums of the words ``at``, given in ``single``, each joined to its next word by a space."""
        held = ~single
        spaced = ~(STEP[(held ^ np.uint32(32)) & np.uint32(255)] ^ held >> np.uint32(8))
        return crc_on(spaced, self.data, self.starts[at + 1], self.ends[at + 1])

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Checksums of all words and word pairs with their text's number."""
        single = self.single()
        return np.concatenate([single, self.paired(self.pairs, single[self.pairs])]), np.concatenate([self.row, self.row[self.pairs]])

    def across_lines(self) -> np.ndarray:
        """Checksums of the word pairs with a line break between them."""
        at = np.unique(np.searchsorted(self.starts, np.flatnonzero(self.data == 10)) - 1)
        at = at[np.isin(at, self.pairs, assume_unique=True)]
        return self.paired(at, crc_on(np.zeros(len(at), np.uint32), self.data, self.starts[at], self.ends[at]))


def feature_counts(texts: DataFrame, buckets: int, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def totals(batches: Iterator[pa.RecordBatch], count) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(0)):
                found += count(Words(data, offsets), batch, first, end)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(found)), pa.array(found[found > 0])], ["bucket", "n"])

    def of_lines(words: Words, batch: pa.RecordBatch, first: int, end: int) -> np.ndarray:
        crc, row = words.features()
        times = batch.column(1).to_numpy()[first:end]
        return np.bincount(crc % buckets, times[row], buckets).astype(np.int64)

    def between_lines(words: Words, *_) -> np.ndarray:
        return np.bincount(words.across_lines() % buckets, minlength=buckets)

    texts = texts.select(F.col(text_col).alias("text")).where("text IS NOT NULL")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").count()
    parts = lines.mapInArrow(lambda b: totals(b, of_lines), "bucket long, n long") \
        .union(texts.where(F.contains("text", F.lit("\n"))).mapInArrow(lambda b: totals(b, between_lines), "bucket long, n long"))
    out = np.zeros(buckets, np.int64)
    for r in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():                # one row per bucket
        out[r.bucket] = r.n
    return out


def feature_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of every bucket's share in the target to that in the corpus, with one added to each count."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (t.size * 1.0 + s.sum()) / ((s + 1) * (t.sum() + t.size)))).astype(np.int64)


def importance_weights(documents: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words, features and mean gain, rounded down, of every whole text; without words the weight is 0."""
    known = documents.sparkSession.sparkContext.broadcast(gains)                          # fixed size: one number per bucket

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for first, end, data, offsets in text_slices(batch.column(1)):
                words = Words(data, offsets)
                crc, row = words.features()
                n = np.bincount(row, minlength=end - first)
                total = np.bincount(row, known.value[crc % len(known.value)], end - first).astype(np.int64)
                found.append((np.diff(words.first), n, total // np.maximum(n, 1)))
            columns = [np.concatenate(x) for x in zip(*found)] or [np.empty(0, np.int64)] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)], ["id", "n_words", "n_features", "weight"])

    return documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(weigh, "id long, n_words long, n_features long, weight long")


def gumbel_noise(key: Column | str, seed: int) -> Column:
    """Thousandths of a standard Gumbel draw, fixed by the key and the seed."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(float(1 << 32)))))


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, by likeness to the target texts.

    Returns for every document its id, ``n_features``, ``weight``, ``score`` and ``rank``: 1 for
    the highest score drawn, null where the document is not drawn; ties go to the smaller id.
    Null and empty texts have no features and weight 0; repeated rows are documents each; a
    null id scores like an empty one.  An empty target still gives weights, an empty corpus no
    rows.  Other columns are ignored.
    """
    folder = work_folder(documents.sparkSession, "resampling")
    gains = feature_gains(feature_counts(documents, buckets, text_col), feature_counts(target, buckets, text_col))
    weighed = stored(importance_weights(documents, gains, id_col, text_col), f"{folder}/weights")
    enough = F.col("n_words") >= least_words
    drawn = weighed.where(enough).count() * percent // 100
    scored = weighed.withColumns({"score": F.col("weight") + gumbel_noise("id", seed), "enough": enough})
    ranked = numbered(scored, F.desc("enough"), F.desc("score"), "id", folder=f"{folder}/ranked")
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score", F.when(F.col("number") < drawn, F.col("number") + 1).alias("rank"))
