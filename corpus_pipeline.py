"""From raw documents to token ids: a training corpus in five stages.

Each stage takes (spark, docs, table_dir) and returns a DataFrame; all but the last return the
columns of ``docs``. :func:`run` applies them to the table ``documents`` of a folder, writing and
rereading the result of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm import exact_dedup, jobs, language_id, mixing, sentencepiece_tokens, simhash
from pitchlab.llm.frames import stored, unused, without_rows


def known_language(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drops documents without any letter, whose language is undetermined, and gives the others
    that have no ``lang`` the one that their text suggests. Documents that repeat an id get the
    surest of their languages. If no document is labelled, languages can't be told apart: then all
    texts with a letter stay as they are."""
    network = language_id.fit(docs)
    readable = language_id.has_letter(docs["text"].cast("string"))
    if network is None:
        return docs.where(docs["doc_id"].isNull() | readable)
    found = stored(language_id.label_languages(docs, network), "languages")
    unknown = found.where(F.col("lang") == language_id.UNKNOWN).select("id", F.lit(False))
    left = without_rows(docs, "doc_id", readable, unknown)
    names = unused(docs, "found_id"), unused(docs, "found_lang")
    surest = found.where(F.col("lang") != language_id.UNKNOWN).groupBy("id").agg(
        F.max_by("lang", F.struct("score", "lang"))).toDF(*names)
    unlabelled = left.where("lang is null").join(surest, F.col("doc_id") == F.col(names[0]), "left")
    filled = unlabelled.withColumn("lang", F.col(names[1]).cast(docs.schema["lang"].dataType))
    return left.where("lang is not null").union(filled.select(*docs.columns))


def distinct_texts(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=jobs.SHINGLE_WORDS, max_bits=jobs.MAX_BITS)


def mixed_sources(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that the sources meet their target weights."""
    return mixing.mix(docs, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE)


def token_ids(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    found = sentencepiece_tokens.encode(docs, jobs.tokenizer_file("piece_bpe_32k.model"))
    return found.select(F.col("id").alias("doc_id"), F.size("token_ids").alias("n_tokens"), "token_ids", "decodes")


STAGES = [
    ("language ID", known_language),
    ("exact dedup", distinct_texts),
    ("SimHash near-dedup", distinct_fingerprints),
    ("source mixing", mixed_sources),
    ("SentencePiece encoding", token_ids),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` in ``table_dir``."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, table_dir), name.lower().replace(" ", "-"))
    return docs
