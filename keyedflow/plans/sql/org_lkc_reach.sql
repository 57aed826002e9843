-- Per org, its distinct lkcs in order of their first five-minute link, and its number of links.
WITH l AS (
    SELECT DISTINCT ON (partition, "offset") partition AS lkc_partition, "offset" AS lkc_offset,
           epoch_ms("timestamp") AS ms, try(decode(key)) AS env, try(decode(value)) AS lkc
    FROM env_lkc_topic
), o AS (
    SELECT DISTINCT ON (partition, "offset") partition AS org_partition, "offset" AS org_offset,
           epoch_ms("timestamp") AS ms, try(decode(value)) AS env, try(decode(key)) AS org
    FROM org_env_topic
), lb AS (
    SELECT *, unnest(range(CAST(floor((ms - 300000) / 300000) AS BIGINT),
                           CAST(floor((ms + 300000) / 300000) AS BIGINT) + 1)) AS b
    FROM l WHERE env IS NOT NULL AND lkc IS NOT NULL AND ms >= 0
), ob AS (
    SELECT *, CAST(floor(ms / 300000) AS BIGINT) AS b
    FROM o WHERE env IS NOT NULL AND org IS NOT NULL AND ms >= 0
), pairs AS (
    SELECT ob.org, lb.lkc, greatest(lb.ms, ob.ms) AS ms, lkc_partition, lkc_offset, org_partition, org_offset
    FROM lb JOIN ob ON lb.env = ob.env AND lb.b = ob.b AND abs(lb.ms - ob.ms) <= 300000
), firsts AS (
    SELECT *, row_number() OVER (PARTITION BY org, lkc
                                 ORDER BY ms, lkc_partition, lkc_offset, org_partition, org_offset) AS rn
    FROM pairs
)
SELECT org,
       '[' || string_agg(lkc, ', ' ORDER BY ms, lkc_partition, lkc_offset, org_partition, org_offset)
              FILTER (WHERE rn = 1) || ']' AS lkcs,
       CAST(count(*) AS BIGINT) AS pairs
FROM firsts
GROUP BY org
