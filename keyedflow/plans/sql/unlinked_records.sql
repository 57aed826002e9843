-- Records of either join input without a partner within five minutes, and the nearest candidate's distance.
WITH l AS (
    SELECT DISTINCT ON (partition, "offset") topic, partition, "offset", "timestamp",
           try(decode(key)) AS env, try(decode(value)) AS other
    FROM env_lkc_topic
), o AS (
    SELECT DISTINCT ON (partition, "offset") topic, partition, "offset", "timestamp",
           try(decode(value)) AS env, try(decode(key)) AS other
    FROM org_env_topic
), recs AS (
    SELECT *, epoch_ms("timestamp") AS ms
    FROM (SELECT 1 AS side, * FROM l UNION ALL SELECT 2, * FROM o)
    WHERE env IS NOT NULL AND other IS NOT NULL AND epoch_ms("timestamp") >= 0
), gaps AS (
    SELECT a.topic, a.partition, a."offset", a.env, a."timestamp", min(abs(a.ms - b.ms)) AS nearest_gap_ms
    FROM recs a LEFT JOIN recs b ON a.env = b.env AND a.side <> b.side
    GROUP BY ALL
)
SELECT * FROM gaps WHERE nearest_gap_ms IS NULL OR nearest_gap_ms > 300000
