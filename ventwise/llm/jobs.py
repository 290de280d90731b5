"""Every operator applied to a whole table of a folder: each function takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventwise.llm.archives import read_archives, write_archives
from ventwise.llm.decontamination import find_contamination
from ventwise.llm.manifest import digest_fields, fold, merkle_proofs, path_digest
from ventwise.llm.minhash import minhash_duplicates
from ventwise.llm.neighbours import nearest_neighbours
from ventwise.llm.packing import pack_documents
from ventwise.llm.quality import score_quality, train_quality
from ventwise.llm.repeats import remove_repeats
from ventwise.llm.resampling import resample
from ventwise.llm.sharding import shard_documents
from ventwise.llm.simhash import near_duplicates
from ventwise.llm.storage import stored, work_folder
from ventwise.llm.tokenfile import read_token_files, write_token_files
from ventwise.llm.tokens import tokenizer_file
from ventwise.llm.transducer import count_tokens

KEEP_SCORE = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: str = "doc_id"):
    """Documents whose labels are never learned from: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def quality_weights(documents: DataFrame, labels: DataFrame):
    """Model of ``labels.quality``, learned from documents that are not held out."""
    labels = labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return train_quality(documents.select("doc_id", "text").join(labels, "doc_id"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to train on."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(documents, quality_weights(documents, _table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents written to binary files and read back: place, length and checksum of each document."""
    folder = work_folder(spark, "token-files")
    files = stored(write_token_files(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), f"{folder}/files"), f"{folder}/list")
    return read_token_files(files).drop("ids")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards with equally many documents."""
    shards = shard_documents(_table(spark, data_dir, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back, with the size and digest of their full payloads."""
    folder = work_folder(spark, "archives")
    files = stored(write_archives(_table(spark, data_dir, "pages"), f"{folder}/files"), f"{folder}/list")
    records = stored(read_archives(files, payloads=False).drop("payload"), f"{folder}/records")
    # The size of a revisit's payload stands with the record that it refers to.
    whole = records.where("record_type = 'response'").select(F.col("page_id").alias("first"), F.col("payload_digest").alias("sha"), F.col("payload_bytes").alias("bytes")).distinct()
    revisits = records.where("record_type = 'revisit'").join(whole, (F.col("refers_to") == F.col("first")) & (F.col("payload_digest") == F.col("sha")))
    found = revisits.withColumn("payload_bytes", F.col("bytes")).select(*records.columns).union(records.where("record_type = 'response'"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens from all documents."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json")).drop("ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that earlier documents hold."""
    kept = remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2048."""
    return count_tokens(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, tried on the table with one length in seven tampered with."""
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    fields = lambda n_chars: digest_fields("doc_id", "source", "lang", n_chars, "text")
    documents = _table(spark, data_dir, "documents")
    found = F.when(changed & F.col("n_chars").isNotNull(), fields(F.col("n_chars") + 1))
    leaves = documents.select("doc_id", "lang", fields("n_chars").alias("leaf"), found.alias("found"))
    proofs = merkle_proofs(leaves, "lang", "doc_id")
    folded = fold(F.coalesce("found", "leaf"))
    return proofs.select("doc_id", "leaf", "subroot", "root", path_digest().alias("proof_sha256"), folded.alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter of all documents drawn for its likeness to the benchmark texts, with every document's weight."""
    return resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their word shingles, and the one of each that stays."""
    return minhash_duplicates(_table(spark, data_dir, "documents"))
