-- The org-to-pkc topic read as a table: latest record per org, tombstones delete.
WITH recs AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp",
           try(decode(key)) AS org, try(decode(value)) AS pkc
    FROM org_pkc_topic
), latest AS (
    SELECT *, row_number() OVER (PARTITION BY org ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS rn
    FROM recs
    WHERE org IS NOT NULL AND epoch_ms("timestamp") >= 0
)
SELECT org, pkc, "timestamp", partition, "offset"
FROM latest WHERE rn = 1 AND pkc IS NOT NULL
