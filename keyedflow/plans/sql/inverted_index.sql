-- Per pkc, its distinct orgs in order of their first record, rendered '[a, b]'.
WITH recs AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp",
           try(decode(key)) AS org, try(decode(value)) AS pkc
    FROM org_pkc_topic
), acc AS (
    SELECT * FROM recs
    WHERE org IS NOT NULL AND pkc IS NOT NULL AND epoch_ms("timestamp") >= 0
), firsts AS (
    SELECT *, row_number() OVER (PARTITION BY pkc, org ORDER BY "timestamp", partition, "offset") AS rn
    FROM acc
)
SELECT pkc, '[' || string_agg(org, ', ' ORDER BY "timestamp", partition, "offset") || ']' AS orgs
FROM firsts WHERE rn = 1
GROUP BY pkc
