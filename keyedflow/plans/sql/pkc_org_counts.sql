-- Per pkc: records, distinct orgs, first and last record time.
WITH recs AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp",
           try(decode(key)) AS org, try(decode(value)) AS pkc
    FROM org_pkc_topic
)
SELECT pkc, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT org) AS BIGINT) AS distinct_orgs,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM recs
WHERE org IS NOT NULL AND pkc IS NOT NULL AND epoch_ms("timestamp") >= 0
GROUP BY pkc
