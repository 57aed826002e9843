"""Word counts over a topic of text lines.

A record's value is a line of text. It is decoded as UTF-8, lower-cased and
split into tokens (see :mod:`keyedflow.functions.text`). From the tokens:

* the global count per word, and its changelog (one update per occurrence);
* counts kept per source partition and never merged;
* per-partition snapshots dumped whenever the partition's stream time enters
  a new interval;
* the top words, exact and estimated in bounded memory;
* the keywords of each feed: words frequent in it and rare in the others;
* the counts in wire form (UTF-8 key, 8-byte big-endian value).

Records are distinct (partition, offset) rows; records with a null value or a
negative timestamp give no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.functions.text import (
    epoch_millis,
    from_millis,
    long_to_bytes,
    tokenize,
    utf8_bytes,
    utf8_text,
)
from keyedflow.operators.aggregates import count_by_key, count_by_partition
from keyedflow.operators.changelog import count_changelog
from keyedflow.operators.event_time import mark_ticks, periodic_snapshots
from keyedflow.operators.records import drop_negative_time, flat_map_values
from keyedflow.operators.sketches import heavy_hitters
from keyedflow.session import job_dir, materialize
from keyedflow.sources.tables import read_topic_table
from keyedflow.sources.topics import decoded, distinct_records

TEXT_TOPIC = "word_topic"

# Time buckets for spreading a hot word's running count over tasks.
CHANGELOG_CHUNK_MS = 60 * 60 * 1000

SNAPSHOT_INTERVAL_MS = 1_000


def text_records(raw: DataFrame, keep_null_values: bool = False) -> DataFrame:
    """Distinct records with non-negative time and their text.

    Columns: partition, offset, timestamp, ts_ms, text (null for a null value,
    kept only with ``keep_null_values``).
    """
    recs = distinct_records(raw, ["partition", "offset", "timestamp", "value"])
    recs = recs.select("partition", "offset", "timestamp",
                       epoch_millis("timestamp").alias("ts_ms"),
                       utf8_text("value").alias("text"))
    recs = drop_negative_time(recs)
    if not keep_null_values:
        recs = recs.where(F.col("text").isNotNull())
    return recs


def word_tokens(records: DataFrame) -> DataFrame:
    """One row per token: the record's columns, ``pos`` and ``token``."""
    return flat_map_values(records, tokenize("text"), value="text").withColumnRenamed("text", "token")


def tokenize_lines(records: DataFrame) -> DataFrame:
    """partition, offset, pos, token for every token of every record."""
    return word_tokens(records).select("partition", "offset",
                                       F.col("pos").cast("int").alias("pos"), "token")


def word_count(records: DataFrame) -> DataFrame:
    """word, count: occurrences of each word over all records."""
    tokens = word_tokens(records.select("text"))
    return count_by_key(tokens, "token").select(F.col("token").alias("word"), "count")


def word_count_by_partition(records: DataFrame) -> DataFrame:
    """partition, word, count: counts per source partition, never merged."""
    tokens = word_tokens(records.select("partition", "text"))
    return count_by_partition(tokens, key="token").select(
        "partition", F.col("token").alias("word"), "count")


def word_count_changelog(records: DataFrame, chunk_ms: int = CHANGELOG_CHUNK_MS) -> DataFrame:
    """One update per token occurrence with the word's running count.

    Occurrences are ordered by (timestamp, partition, offset, pos). Columns:
    partition, offset, pos, word, count, ts.
    """
    # Only the ordering columns travel with the tokens, so both branches of the
    # running count read the same shuffled rows and Spark computes them once.
    tokens = word_tokens(records.select("partition", "offset", "ts_ms", "text")).withColumn(
        "_chunk", F.floor(F.col("ts_ms") / F.lit(chunk_ms)))
    log = count_changelog(tokens, key="token",
                          order=["ts_ms", "partition", "offset", "pos"], chunk="_chunk")
    return log.select("partition", "offset", F.col("pos").cast("int").alias("pos"),
                      F.col("token").alias("word"), "count", from_millis("ts_ms").alias("ts"))


def word_count_snapshots(records: DataFrame, interval_ms: int = SNAPSHOT_INTERVAL_MS,
                         order: list | None = None) -> DataFrame:
    """Per-partition counts dumped in full at each stream-time tick.

    ``records`` must keep null values (:func:`text_records` with
    ``keep_null_values=True``): they give no tokens but move stream time.
    ``order`` (default offset) orders each partition's records uniquely.
    Columns: partition, tick_ts, word, count.

    With the default order, (partition, offset) identifies a record, so ticks
    are marked on positions and times only; that narrow table is written once
    and joined back to the texts by position.
    """
    if order is None:
        positions = records.select("partition", "offset", "ts_ms")
        marked = materialize(mark_ticks(positions, interval_ms, by=["partition"]))
        texts = records.where(F.col("text").isNotNull()).select("partition", "offset", "text")
        with_snap = texts.join(marked.select("partition", "offset", "snapshot_no"),
                               ["partition", "offset"])
    else:
        marked = mark_ticks(records, interval_ms, by=["partition"], order=order)
        with_snap = marked.where(F.col("text").isNotNull())
    tokens = word_tokens(with_snap.select("partition", "snapshot_no", "text"))
    snaps = periodic_snapshots(marked, tokens, by=["partition"], item="token")
    return snaps.select("partition", "tick_ts", F.col("token").alias("word"), "count")


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """rank, word, count of the ``n`` most frequent words (count desc, then word)."""
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def approx_top_words(records: DataFrame, n: int = 100, capacity: int = 1000) -> DataFrame:
    """word, est_count of about the ``n`` most frequent words, in bounded memory.

    Estimates undercount by at most N / (capacity + 1), N being the number of
    tokens; the ``n`` largest estimates are returned.
    """
    tokens = word_tokens(records.select("text"))
    est = heavy_hitters(tokens, "token", capacity)
    return (est.orderBy(F.desc("est_count"), F.asc("token")).limit(n)
            .select(F.col("token").alias("word"), "est_count"))


def feed_keywords(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` words that best tell each feed (record key) from the others.

    A word scores its count in the feed times ln(feeds with words / feeds with this
    word), rounded to 6 decimals; ties go to the smaller word. Words that every
    feed uses score 0 and are left out. Columns: feed, rank, word, count, feeds, score.
    """
    texts = (decoded(raw, keep_negative=False).where(F.col("key").isNotNull())
             .select(F.col("key").alias("feed"), F.col("value").alias("text")))
    counts = materialize(word_tokens(texts).where(F.col("token") != "")
                         .groupBy("feed", F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count")))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("feeds"))
    all_feeds = counts.select(F.count_distinct("feed")).scalar()
    scored = counts.join(spread, "word").withColumn(
        "score", F.round(F.col("count") * F.ln(all_feeds / F.col("feeds")), 6)).where(F.col("score") > 0)
    best = Window.partitionBy("feed").orderBy(F.desc("score"), F.asc("word"))
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("feed", "rank", "word", "count", "feeds", "score"))


def encode_counts(counts: DataFrame) -> DataFrame:
    """key (the word's UTF-8 bytes), value (the count as 8 big-endian bytes)."""
    return counts.select(utf8_bytes("word").alias("key"), long_to_bytes("count").alias("value"))


def _text(spark: SparkSession, tables_dir: str, keep_null_values: bool = False) -> DataFrame:
    return text_records(read_topic_table(spark, tables_dir, TEXT_TOPIC), keep_null_values)


def _write_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = job_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count words of the text topic and write the counts to a table keyed by word."""
    return _write_and_read(spark, word_count(_text(spark, tables_dir)), "word_count")


def tokenize_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenize_lines(_text(spark, tables_dir))


def word_count_changelog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count_changelog(_text(spark, tables_dir))


def word_count_by_partition_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count_by_partition(_text(spark, tables_dir))


def word_count_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count_snapshots(_text(spark, tables_dir, keep_null_values=True))


def top_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_words(word_count(_text(spark, tables_dir)))


def approx_top_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_words(_text(spark, tables_dir))


def feed_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_keywords(read_topic_table(spark, tables_dir, TEXT_TOPIC))


def word_count_encoded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the word counts to an output topic in wire form and read it back."""
    encoded = encode_counts(word_count(_text(spark, tables_dir)))
    return _write_and_read(spark, encoded, "word_count_out")
