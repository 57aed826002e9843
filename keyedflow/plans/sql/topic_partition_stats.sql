-- Health per topic partition: rows, records, offset range and gaps, nulls, times, late records.
WITH raw AS (
    SELECT topic, partition, "offset", "timestamp", key, value FROM word_topic
    UNION ALL SELECT topic, partition, "offset", "timestamp", key, value FROM org_pkc_topic
    UNION ALL SELECT topic, partition, "offset", "timestamp", key, value FROM org_env_topic
    UNION ALL SELECT topic, partition, "offset", "timestamp", key, value FROM env_lkc_topic
), recs AS (
    SELECT DISTINCT ON (topic, partition, "offset") * FROM raw
), rows_per AS (
    SELECT topic, partition, count(*) AS n FROM raw GROUP BY 1, 2
), timed AS (
    SELECT *, max(epoch_ms("timestamp")) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
    FROM recs WHERE epoch_ms("timestamp") >= 0
), late AS (
    SELECT topic, partition, count(*) FILTER (WHERE epoch_ms("timestamp") < st) AS n FROM timed GROUP BY 1, 2
)
SELECT r.topic, r.partition, CAST(any_value(rows_per.n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS records,
       min(r."offset") AS min_offset, max(r."offset") AS max_offset,
       max(r."offset") - min(r."offset") + 1 - count(*) AS missing_offsets,
       CAST(count(*) FILTER (WHERE key IS NULL) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE epoch_ms("timestamp") < 0) AS BIGINT) AS negative_ts,
       min("timestamp") FILTER (WHERE epoch_ms("timestamp") >= 0) AS min_ts,
       max("timestamp") FILTER (WHERE epoch_ms("timestamp") >= 0) AS max_ts,
       CAST(coalesce(any_value(late.n), 0) AS BIGINT) AS late
FROM recs r
JOIN rows_per USING (topic, partition)
LEFT JOIN late USING (topic, partition)
GROUP BY r.topic, r.partition
