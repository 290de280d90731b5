"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder of
tables; it returns the documents that it keeps, the last one the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ventwise.llm.decontamination import find_contamination
from ventwise.llm.jobs import KEEP_SCORE, quality_weights
from ventwise.llm.packing import pack_documents
from ventwise.llm.quality import score_quality
from ventwise.llm.repeats import remove_repeats
from ventwise.llm.simhash import near_duplicates
from ventwise.llm.storage import stored, work_folder
from ventwise.llm.tokens import tokenizer_file


def spare_name(docs: DataFrame, name: str) -> str:
    """The name, lengthened until no column of the documents has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; empty texts are scored like any other."""
    weights = quality_weights(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = spare_name(docs, "quality_score")
    return score_quality(docs, weights, score_col=score).where(F.col(score) >= KEEP_SCORE).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once if its row is repeated.

    Documents without an id cannot be told apart and stay.
    """
    groups = near_duplicates(docs, shingle=3, distance=3)
    firsts = stored(groups.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count_if(F.col("doc_id") == F.col("component_id")).alias("n")), work_folder(spark, "firsts"))
    # Few documents go, so their ids are what travels to the texts.
    gone, repeated = stored(firsts.where("n = 0").select("doc_id"), work_folder(spark, "gone")), firsts.where("n > 1").select("doc_id")
    kept = docs.join(gone, "doc_id", "left_anti")
    if repeated.head(1):
        number = spare_name(docs, "copy_number")
        one = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text")))
        copies = kept.join(repeated, "doc_id", "left_semi").withColumn(number, one).where(F.col(number) == 1)
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(copies.drop(number))
    return kept.select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; a document with nothing else goes."""
    own = {c: spare_name(docs, f"{c.lower()}_before") for c in docs.columns if c.lower() in ("n_words", "n_removed")}
    text = remove_repeats(docs.withColumnsRenamed(own)).where("n_removed = 0 OR n_removed < n_words").drop("n_words", "n_removed")
    text = text.withColumnsRenamed({new: old for old, new in own.items()})
    return text.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whether or not they have an id."""
    key = F.xxhash64("text")                              # equal texts hold the same items
    leaks = find_contamination(docs.select(key.alias("text_key"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="text_key")
    found = stored(leaks.select("text_key").distinct(), work_folder(spark, "leaks"))
    return docs.join(found, key == found["text_key"], "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is a table in the shared folder."""
    folder = work_folder(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
