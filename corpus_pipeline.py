"""A training corpus from the documents table, in five stages.

Each stage takes the documents that the one before it kept, applies one operator
of ``keyedflow.llm`` to all of them and returns what it keeps. ``run`` writes
each result as Parquet and reads it again for the next stage.

Rows without an id are documents of their own. Rows that repeat an id are judged
alike and stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import line_dedup, mixing, packing, quality, simhash
from keyedflow.llm.common import stored
from keyedflow.llm.jobs import tokenizer_path


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``: the id or, in rows without one, a number above all ids.

    Those rows are stored first, so that they keep their numbers.
    """
    above = F.lit(1 << 62).cast("decimal(20,0)") * 2
    unnamed = stored(docs.where("doc_id IS NULL").withColumn("_row", F.monotonically_increasing_id()),
                     "documents_without_id")
    return (docs.where("doc_id IS NOT NULL").withColumn("_key", F.col("doc_id").cast("decimal(20,0)"))
            .unionByName(unnamed.withColumn("_key", (above + F.col("_row")).cast("decimal(20,0)")).drop("_row")))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return quality.apply_quality_rules(rows, "row.text", keep=["row"]).where("kept").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds; emptied ones go."""
    cut = line_dedup.remove_repeated_chunks(docs, count_col=None).where(F.trim("text") != "")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(keyed, "_key")
    stay = groups.where(F.col("_key") == F.col("component_id")).select("_key").distinct()
    return keyed.join(stay, "_key", "left_semi").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, rounded to whole documents."""
    keyed = _keyed(docs)
    mixed = mixing.mix_sources(keyed, mixing.word_count(F.col("text")), "_key")
    # Rows that repeat an id share what the mix takes of it.
    times = mixed.groupBy("_key").agg(
        F.round(F.sum("taken") / F.sum("size")).cast("int").alias("_times")).where("_times > 0")
    # The repeats grow with the documents, so they are joined the same way at every size.
    return (keyed.join(stored(times, "document_repeats").hint("merge"), "_key")
            .withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_repeated_passages),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
