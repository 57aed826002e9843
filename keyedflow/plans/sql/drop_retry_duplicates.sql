-- Records of the org-to-pkc topic that are not producer retries of their predecessor.
WITH recs AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", key, value, "timestamp"
    FROM org_pkc_topic
), prev AS (
    SELECT *, lag(key) OVER w AS pk, lag(value) OVER w AS pv, lag("timestamp") OVER w AS pt,
           lag("offset") OVER w AS po
    FROM recs WINDOW w AS (PARTITION BY partition ORDER BY "offset")
)
SELECT partition, "offset", try(decode(key)) AS key, try(decode(value)) AS value, "timestamp"
FROM prev
WHERE NOT (po IS NOT NULL AND pk IS NOT DISTINCT FROM key AND pv IS NOT DISTINCT FROM value AND pt = "timestamp")
