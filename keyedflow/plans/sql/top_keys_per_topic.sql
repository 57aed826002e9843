-- Per topic, the ten keys with the most records and their share of all records.
WITH recs AS (
    SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", try(decode(key)) AS key
    FROM (SELECT topic, partition, "offset", key FROM word_topic
          UNION ALL SELECT topic, partition, "offset", key FROM org_pkc_topic
          UNION ALL SELECT topic, partition, "offset", key FROM org_env_topic
          UNION ALL SELECT topic, partition, "offset", key FROM env_lkc_topic)
), totals AS (
    SELECT topic, count(*) AS total FROM recs GROUP BY topic
), per_key AS (
    SELECT topic, key, count(*) AS records FROM recs WHERE key IS NOT NULL GROUP BY topic, key
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key) AS rank FROM per_key
)
SELECT topic, CAST(rank AS INTEGER) AS rank, key, CAST(records AS BIGINT) AS records,
       records / total AS share
FROM ranked JOIN totals USING (topic)
WHERE rank <= 10
