-- Runs of successive records of an org with the same pkc, and when the next run began.
WITH recs AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp",
           try(decode(key)) AS org, try(decode(value)) AS pkc
    FROM org_pkc_topic
), flagged AS (
    SELECT *, row_number() OVER w = 1 OR pkc IS DISTINCT FROM lag(pkc) OVER w AS moved
    FROM recs WHERE org IS NOT NULL AND epoch_ms("timestamp") >= 0
    WINDOW w AS (PARTITION BY org ORDER BY "timestamp", partition, "offset")
), numbered AS (
    SELECT *, sum(moved::INT) OVER (PARTITION BY org ORDER BY "timestamp", partition, "offset") AS stay
    FROM flagged
), stays AS (
    SELECT org, stay, any_value(pkc) AS pkc, min("timestamp") AS from_ts, count(*) AS records,
           min({'t': "timestamp", 'p': partition, 'o': "offset"}) AS f
    FROM numbered GROUP BY org, stay
), ended AS (
    SELECT *, lead(from_ts) OVER (PARTITION BY org ORDER BY stay) AS to_ts FROM stays
)
SELECT org, pkc, from_ts, to_ts, f.p AS partition, f.o AS "offset", records FROM ended WHERE pkc IS NOT NULL
