"""The corpus operators applied to the tables of a folder, one function each.

Every job reads ``<tables_dir>/<table>.parquet`` whole. Tokenizer files come
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import (
    exact_dedup,
    html_text,
    lexical_search,
    line_dedup,
    mixing,
    packing,
    piece_counts,
    quality,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from keyedflow.session import job_dir
from keyedflow.sources.tables import read_table

SHARDS = tuple(f"shard-{i:04d}" for i in range(256))


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.apply_quality_rules(read_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and how many lines went."""
    cut = line_dedup.remove_repeated_chunks(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "text", "removed_lines")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids to token files, and return what the files hold of each."""
    path = job_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_path())
    return token_files.read_token_files(spark, path)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a third of the ids is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    # At most as many labels as the model may train on, so they can be broadcast.
    labels = (read_table(spark, tables_dir, "labels").where(~held_out & F.col("toxic").isNotNull())
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id")).limit(20_000))
    model = toxicity.train(docs.join(F.broadcast(labels), "doc_id"))
    scores = toxicity.score_texts(docs, model)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"), mixing.word_count(F.col("text")))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and which one stays."""
    return exact_dedup.find_exact_copies(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path())


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the shard that it is placed on."""
    return sharding.place_on_shards(read_table(spark, tables_dir, "documents"), SHARDS)


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and its group of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens every document has, and whether they are more than 4,096."""
    return piece_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to find leaked items."""
    return lexical_search.rank_documents(read_table(spark, tables_dir, "documents"),
                                         read_table(spark, tables_dir, "benchmark"))
