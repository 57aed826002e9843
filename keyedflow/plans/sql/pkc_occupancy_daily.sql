-- Orgs per pkc at the end of every day with records, and how many came and went since the day before.
WITH recs AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp",
           CAST(make_timestamp(epoch_us("timestamp")) AS DATE) AS day,
           try(decode(key)) AS org, try(decode(value)) AS pkc
    FROM org_pkc_topic
), kept AS (
    SELECT * FROM recs WHERE org IS NOT NULL AND epoch_ms("timestamp") >= 0
), days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT DISTINCT day FROM kept)
), places AS (
    SELECT DISTINCT ON (d.n, k.org) d.n, k.org, k.pkc
    FROM days d JOIN kept k ON k.day <= d.day
    ORDER BY d.n, k.org, k."timestamp" DESC, k.partition DESC, k."offset" DESC
), changes AS (
    SELECT coalesce(a.n, b.n + 1) AS n, coalesce(a.pkc, b.pkc) AS pkc,
           a.n IS NOT NULL AS here, b.n IS NOT NULL AS was
    FROM (SELECT * FROM places WHERE pkc IS NOT NULL) a
    FULL JOIN (SELECT * FROM places WHERE pkc IS NOT NULL) b ON b.n + 1 = a.n AND b.org = a.org AND b.pkc = a.pkc
)
SELECT d.day, c.pkc, count(*) FILTER (here) AS orgs, count(*) FILTER (here AND NOT was) AS arrived,
       count(*) FILTER (was AND NOT here) AS departed
FROM changes c JOIN days d ON d.n = c.n GROUP BY d.day, c.pkc
