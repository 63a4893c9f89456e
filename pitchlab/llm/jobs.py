"""Ready-to-run corpus jobs. Each takes (spark, table_dir), where the folder holds the tables
``documents``, ``embeddings`` and ``pages`` as Parquet, works on a whole table and returns one row
per row of it, unless said otherwise. Tokenizer files are taken from ``TOKENIZER_DIR``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm import (byte_bpe, embedding_dedup, exact_dedup, language_id, mixing, sentencepiece_tokens, sharding,
                          simhash, substring_dedup, token_alignment, token_files, vector_codes, warc)
from pitchlab.llm.frames import stored
from pitchlab.session import work_dir

SOURCE_WEIGHTS = [3, 1, 2]
MIX_SHARE = 1.5
MIN_COSINE = 0.93
SHINGLE_WORDS, MAX_BITS = 4, 4
SHARDS = 8
END_ID = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/{name}.parquet")


def embedding_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Near-duplicate vectors: how many others each is linked to, and its group."""
    found = embedding_dedup.linked_vectors(_table(spark, table_dir, "embeddings"), threshold=MIN_COSINE)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))


def simhash_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, table_dir, "documents"), shingle_words=SHINGLE_WORDS,
                                    max_bits=MAX_BITS)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def page_archive(spark: SparkSession, table_dir: str) -> DataFrame:
    """Writes all pages as deduplicated WARC archives and lists what the archives hold."""
    path = work_dir(spark, "archive")
    warc.write_archive(_table(spark, table_dir, "pages"), path)
    found = warc.resolve_revisits(stored(warc.read_archive(spark, path, payloads=False), "archive-records"))
    return found.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def encoded_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, their number, and whether they decode to its text."""
    found = sentencepiece_tokens.encode(_table(spark, table_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return found.select(F.col("id").alias("doc_id"), F.size("token_ids").alias("n_tokens"), "token_ids", "decodes")


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources to target weights takes."""
    found = mixing.copies(_table(spark, table_dir, "documents"), SOURCE_WEIGHTS, MIX_SHARE)
    return found.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each document's language, by a network trained on three quarters of the labelled ones."""
    docs = _table(spark, table_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    network = language_id.fit(docs.where(~held_out))
    found = language_id.label_languages(docs, network)
    return found.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def exact_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each document's group of equal texts, the document that stays, and the text's digest."""
    found = exact_dedup.duplicate_groups(_table(spark, table_dir, "documents"), every_row=True)
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size",
                        (F.col("id") == F.col("keep_id")).alias("kept"), F.col("sha256").alias("text_sha256"))


def repeated_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per passage of a document that other documents have too."""
    return substring_dedup.repeated_spans(_table(spark, table_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each document's shard and place in it, and its shard if one more is appended."""
    found = sharding.assign_shards(_table(spark, table_dir, "documents"), shards=SHARDS)
    return found.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                        "grown_shard")


def document_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """Writes all documents as token files and lists what the files hold of each."""
    path = work_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, table_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"),
                                  END_ID)
    return token_files.token_index(spark, path).withColumnRenamed("id", "doc_id")


def vector_compression(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each vector's code of eight codebook entries and its error, with the codebooks' digest."""
    codes, codebooks = vector_codes.compress(_table(spark, table_dir, "embeddings"))
    return vector_codes.with_label_error(codes).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error",
        F.lit(vector_codes.digest(codebooks)).alias("codebooks_sha256"))


def token_matches(spark: SparkSession, table_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how frequent the matches are."""
    found = token_alignment.align(_table(spark, table_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                  tokenizer_file("piece_bpe_32k.model"))
    sha256 = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    scored = token_alignment.score_links(stored(found.select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), "links",
        sha256.alias("groups_sha256")), "aligned-tokens"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def byte_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """Digests of each document's byte-level token ids and of the text that they decode to."""
    path = tokenizer_file("byte_bpe_50k.json")
    found = byte_bpe.decode(byte_bpe.encode(_table(spark, table_dir, "documents"), path), path)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return found.select(F.col("id").alias("doc_id"), F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
