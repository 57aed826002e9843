-- Every env with its latest org, its latest lkc and the latest pkc of the org.
WITH oe AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp",
           try(decode(key)) AS org, try(decode(value)) AS env
    FROM org_env_topic
), el AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp",
           try(decode(key)) AS env, try(decode(value)) AS lkc
    FROM env_lkc_topic
), op AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp",
           try(decode(key)) AS org, try(decode(value)) AS pkc
    FROM org_pkc_topic
), owners AS (
    SELECT DISTINCT ON (env) env, org FROM oe
    WHERE org IS NOT NULL AND env IS NOT NULL AND epoch_ms("timestamp") >= 0
    ORDER BY env, "timestamp" DESC, partition DESC, "offset" DESC
), lkcs AS (
    SELECT DISTINCT ON (env) env, lkc FROM el
    WHERE env IS NOT NULL AND epoch_ms("timestamp") >= 0
    ORDER BY env, "timestamp" DESC, partition DESC, "offset" DESC
), pkcs AS (
    SELECT DISTINCT ON (org) org, pkc FROM op
    WHERE org IS NOT NULL AND epoch_ms("timestamp") >= 0
    ORDER BY org, "timestamp" DESC, partition DESC, "offset" DESC
)
SELECT env, owners.org, l.lkc, pkcs.pkc
FROM owners FULL JOIN (SELECT * FROM lkcs WHERE lkc IS NOT NULL) l USING (env)
LEFT JOIN pkcs ON pkcs.org = owners.org
