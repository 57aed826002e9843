-- One row per (record, problem) of the four landed topics.
WITH raw AS (
    SELECT topic, partition, "offset", key, value, "timestamp" FROM word_topic
    UNION ALL SELECT topic, partition, "offset", key, value, "timestamp" FROM org_pkc_topic
    UNION ALL SELECT topic, partition, "offset", key, value, "timestamp" FROM org_env_topic
    UNION ALL SELECT topic, partition, "offset", key, value, "timestamp" FROM env_lkc_topic
), recs AS (
    SELECT topic, partition, "offset", any_value(key) AS key, any_value(value) AS value,
           any_value("timestamp") AS ts, count(*) AS copies
    FROM raw GROUP BY topic, partition, "offset"
), issues AS (
    SELECT topic, partition, "offset", 'null_key' AS issue FROM recs WHERE key IS NULL
    UNION ALL SELECT topic, partition, "offset", 'null_value' FROM recs WHERE value IS NULL
    UNION ALL SELECT topic, partition, "offset", 'invalid_utf8_key' FROM recs
              WHERE key IS NOT NULL AND try(decode(key)) IS NULL
    UNION ALL SELECT topic, partition, "offset", 'invalid_utf8_value' FROM recs
              WHERE value IS NOT NULL AND try(decode(value)) IS NULL
    UNION ALL SELECT topic, partition, "offset", 'negative_timestamp' FROM recs WHERE epoch_ms(ts) < 0
    UNION ALL SELECT topic, partition, "offset", 'repeated_delivery' FROM recs WHERE copies > 1
)
SELECT * FROM issues
