"""keyedflow: keyed-record stream processing on Spark.

Batch and Structured Streaming jobs over topics landed as tables (key, value,
topic, partition, offset, timestamp): word counts and their changelogs,
per-partition snapshots, inverted indexes kept in first-seen order, five-minute
interval joins, topic health reports, consumer-group offset analytics and the
analysis of consumer client logs.
"""

__all__ = ["session", "functions", "operators", "sources", "plans", "streaming"]
