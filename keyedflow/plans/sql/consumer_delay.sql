-- At every commit, the age of the first record at or above it; records arrive at their partition's stream time.
WITH recs AS (
    SELECT DISTINCT 'text_lines_in' AS topic, partition, "offset", epoch_ms("timestamp") AS ms FROM word_topic
    UNION ALL SELECT DISTINCT 'org_pkc' AS topic, partition, "offset", epoch_ms("timestamp") AS ms FROM org_pkc_topic
), log AS (
    SELECT topic, partition, "offset", max(ms) OVER (PARTITION BY topic, partition ORDER BY "offset") AS arrived
    FROM recs WHERE ms >= 0
), commits AS (
    SELECT DISTINCT group_id, topic, partition, commit_ts, committed_offset FROM offset_commits
)
SELECT c.*, l."offset" AS next_offset,
       CASE WHEN (c.topic, c.partition) IN (SELECT (topic, partition) FROM log)
            THEN greatest(coalesce(epoch_ms(c.commit_ts) - l.arrived, 0), 0) END AS delay_ms
FROM commits c ASOF LEFT JOIN log l
  ON l.topic = c.topic AND l.partition = c.partition AND c.committed_offset <= l."offset"
