"""Find benchmark items inside documents.

Size-partitioned MinHash containment search.  Shingles that occur in no item cannot raise an
item's containment, so a document is reduced to its shingles that some item has; its size is
then close to that of the items it holds.  Reduced documents and items are partitioned by
size.  For two partitions, their sizes turn the containment threshold into a least Jaccard
similarity, and that sets how many MinHash values are needed to miss a pair with a given small
chance.  Partitions that could not reach the threshold never meet.  Where items are so small
beside the documents that this takes too many values, an item is looked up by its rarest
shingles instead: so many that whoever holds enough of the item has one of them.  Candidates
are verified by exact containment.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ventwise.llm.storage import stored, work_folder

MOST_BROADCAST = 1_000_000                                # item shingles, 8 bytes each


def shingle_rows(table: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """One row per run of ``size`` words with the words and their hash; words are lower-case letters and digits."""
    # The words are a column of their own: a generator would split the text again for each use.
    words = table.select(F.col(key).alias("key"), F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "").alias("words"))
    count = F.greatest(F.size("words") - (size - 1), F.lit(0))
    runs = F.arrays_zip(*(F.slice("words", i + 1, count).alias(f"w{i}") for i in range(size)))
    return words.select("key", F.inline(runs).alias(*(f"w{i}" for i in range(size)))).withColumn("hash", F.xxhash64(*(f"w{i}" for i in range(size))))


def keys_needed(upper: int, smallest_item: int, threshold: float, miss: float) -> int:
    """MinHash values by which a document of up to ``upper`` shingles meets any item it holds."""
    shared = threshold * smallest_item
    jaccard = shared / (upper + smallest_item - shared)
    return math.ceil(math.log(miss) / math.log1p(-min(jaccard, 1 - 1e-9)))


def search_plan(documents: list[int], items: list[tuple[int, int]], threshold: float, miss: float, most_values: int) -> list[tuple[int, int, int]]:
    """How documents of each size class meet items of each: (document class, item class, MinHash values or 0 for rare shingles).

    ``items`` holds each item class with its smallest size.  Class ``c`` has 2^c to 2^(c+1) - 1 shingles.
    """
    plan = []
    for c in documents:
        upper = (2 << c) - 1
        for d, smallest in items:
            if threshold * smallest <= upper:
                values = keys_needed(upper, smallest, threshold, miss)
                plan.append((c, d, values if values <= min(most_values, upper) else 0))
    return plan


def _rows(spark: SparkSession, rows: list[tuple[int, ...]], *names: str) -> DataFrame:
    kind = f"array<struct<{','.join(f'{n}:int' for n in names)}>>"
    return spark.range(1).select(F.inline(F.array(*(F.struct(*map(F.lit, r)) for r in rows)).cast(kind)))


def minhash_keys(hashes: str, values: str) -> Column:
    """The first ``values`` MinHash values of a set of hashes, as keys that meet only within a document class."""
    least = lambda k: F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, k)))
    return F.when(F.col(values) > 0, F.transform(F.sequence(F.lit(0), F.col(values) - 1), lambda k: F.xxhash64("class", k, least(k)))) \
        .otherwise(F.array().cast("array<bigint>"))


def candidates(reduced: DataFrame, tests: DataFrame, threshold: float, miss: float, most_values: int) -> DataFrame:
    """Pairs (key, item) that share a search key; ``tests`` lists each item's shingles rarest first."""
    spark, size = reduced.sparkSession, F.size("item_shingles")
    # A class for each power of two: a handful of rows.
    present = [r[0] for r in reduced.select("class").distinct().collect()]
    plan = search_plan(present, [tuple(r) for r in tests.groupBy("item_class").agg(F.min(size)).collect()], threshold, miss, most_values)
    of_class = {c: [n for at, _, n in plan if at == c] for c, _, _ in plan}
    hashed = lambda shingles: F.transform(shingles, lambda s: F.xxhash64(s)).alias("hashes")
    single = lambda hashes: F.transform(hashes, lambda h: F.xxhash64("class", h))
    none = F.array().cast("array<bigint>")
    left = reduced.join(_rows(spark, [(c, max(n), int(0 in n)) for c, n in of_class.items()], "class", "n_values", "by_shingle"), "class") \
        .select("key", "class", "n_values", "by_shingle", hashed("shingles")) \
        .select("key", F.explode(F.concat(minhash_keys("hashes", "n_values"), F.when(F.col("by_shingle") == 1, single("hashes")).otherwise(none))).alias("at"))
    # With one key more than an item may miss, no document that holds enough of it is overlooked.
    spare = (size - F.ceil(size * threshold - 1e-6) + 1).cast("int")
    right = tests.join(_rows(spark, plan, "class", "item_class", "n_values"), "item_class") \
        .select("key", "class", "n_values", spare.alias("spare"), hashed("item_shingles")) \
        .select(F.col("key").alias("item"), F.explode(F.when(F.col("n_values") > 0, minhash_keys("hashes", "n_values")).otherwise(single(F.slice("hashes", F.lit(1), F.col("spare"))))).alias("at"))
    return left.join(right, "at").select("key", "item").distinct()


def find_contamination(documents: DataFrame, items: DataFrame, shingle: int = 5, threshold: float = 0.8, miss: float = 1e-9, most_values: int = 128,
                       id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and an item of whose distinct word shingles it holds ``threshold`` or more.

    Returns document id, item id, ``n_shared`` and ``containment``.  Items with fewer words than
    a shingle, and null or empty texts, match nothing.  Rows that repeat an id count as one
    document or item with all their shingles; an empty table on either side gives no pairs.
    Other columns are ignored.  ``most_values`` bounds the MinHash values computed for a document.
    """
    folder = work_folder(documents.sparkSession, "contamination")
    words = F.concat_ws(" ", *(f"w{i}" for i in range(shingle)))
    tests = stored(shingle_rows(items, item_col, item_text_col, shingle).groupBy("key").agg(F.collect_set(words).alias("item_shingles")), f"{folder}/items")
    total = tests.agg(F.sum(F.size("item_shingles"))).first()[0] or 0
    known = tests.select(F.explode("item_shingles").alias("shingle")).select(F.xxhash64(*(F.split("shingle", " ")[i] for i in range(shingle))).alias("hash")).distinct()
    known = F.broadcast(known) if total <= MOST_BROADCAST else known
    reduced = shingle_rows(documents, id_col, text_col, shingle).join(known, "hash", "left_semi").groupBy("key").agg(F.collect_set(words).alias("shingles"))
    size_class = lambda shingles: F.floor(F.log2(F.size(shingles))).cast("int")
    reduced = stored(reduced.withColumn("class", size_class("shingles")), f"{folder}/reduced")
    holders = reduced.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"))
    ranked = tests.select("key", F.explode("item_shingles").alias("shingle")).join(holders, "shingle", "left").groupBy("key") \
        .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle"))).getField("shingle").alias("item_shingles"))
    tests = stored(ranked.withColumn("item_class", size_class("item_shingles")), f"{folder}/ranked")
    pairs = candidates(reduced, tests, threshold, miss, most_values)
    shared = F.size(F.array_intersect("shingles", "item_shingles"))
    found = pairs.join(reduced.withColumnRenamed("key", "doc_key"), F.col("key").eqNullSafe(F.col("doc_key"))).join(tests.withColumnRenamed("key", "item_key"), F.col("item").eqNullSafe(F.col("item_key")))
    return found.select(F.col("key").alias(id_col), F.col("item").alias(item_col), shared.alias("n_shared"), (shared / F.size("item_shingles")).alias("containment")).where(F.col("containment") >= threshold)
