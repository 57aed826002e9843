-- Every lkc report with the org that had named its env last by then, and that org's pkc then.
WITH el AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp",
           try(decode(key)) AS env, try(decode(value)) AS lkc
    FROM env_lkc_topic
), oe AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp",
           try(decode(key)) AS org, try(decode(value)) AS env
    FROM org_env_topic
), op AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp",
           try(decode(key)) AS org, try(decode(value)) AS pkc
    FROM org_pkc_topic
), owned AS (
    SELECT DISTINCT ON (el.partition, el."offset") el.*, oe.org
    FROM el LEFT JOIN oe ON oe.env = el.env AND oe.org IS NOT NULL AND epoch_ms(oe."timestamp") >= 0
                        AND oe."timestamp" <= el."timestamp"
    WHERE el.env IS NOT NULL AND el.lkc IS NOT NULL AND epoch_ms(el."timestamp") >= 0
    ORDER BY el.partition, el."offset", oe."timestamp" DESC NULLS LAST, oe.partition DESC, oe."offset" DESC
)
SELECT DISTINCT ON (o.partition, o."offset") o.partition, o."offset", o."timestamp", o.env, o.lkc, o.org, op.pkc
FROM owned o LEFT JOIN op ON op.org = o.org AND epoch_ms(op."timestamp") >= 0 AND op."timestamp" <= o."timestamp"
ORDER BY o.partition, o."offset", op."timestamp" DESC NULLS LAST, op.partition DESC, op."offset" DESC
