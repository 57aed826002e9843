-- Join inputs more than 24 hours (window plus grace) behind their partition's stream time.
WITH recs AS (
    SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", "timestamp"
    FROM (SELECT topic, partition, "offset", "timestamp" FROM org_env_topic
          UNION ALL SELECT topic, partition, "offset", "timestamp" FROM env_lkc_topic)
), timed AS (
    SELECT *, max(epoch_ms("timestamp")) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
    FROM recs WHERE epoch_ms("timestamp") >= 0
)
SELECT topic, partition, "offset", "timestamp", make_timestamp(st * 1000) AS stream_time,
       st - epoch_ms("timestamp") AS lateness_ms
FROM timed WHERE epoch_ms("timestamp") < st - 86400000
