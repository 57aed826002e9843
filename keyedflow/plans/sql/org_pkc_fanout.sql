-- Per org, its distinct pkcs in order of their first record, and how many.
WITH recs AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp",
           try(decode(key)) AS org, try(decode(value)) AS pkc
    FROM org_pkc_topic
), acc AS (
    SELECT * FROM recs
    WHERE org IS NOT NULL AND pkc IS NOT NULL AND epoch_ms("timestamp") >= 0
), firsts AS (
    SELECT *, row_number() OVER (PARTITION BY org, pkc ORDER BY "timestamp", partition, "offset") AS rn
    FROM acc
)
SELECT org, '[' || string_agg(pkc, ', ' ORDER BY "timestamp", partition, "offset") || ']' AS pkcs,
       CAST(count(*) AS BIGINT) AS pkc_count
FROM firsts WHERE rn = 1
GROUP BY org
