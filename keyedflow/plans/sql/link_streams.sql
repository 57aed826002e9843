-- Every env-to-lkc record paired with every org-to-env record of the same env
-- whose timestamps differ by at most five minutes (inclusive), as 'lkc: org'.
-- Time buckets of five minutes keep the join from comparing all pairs of an env.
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
)
SELECT lb.env, lb.lkc || ': ' || ob.org AS value, make_timestamp(greatest(lb.ms, ob.ms) * 1000) AS ts,
       lkc_partition, lkc_offset, org_partition, org_offset
FROM lb JOIN ob ON lb.env = ob.env AND lb.b = ob.b AND abs(lb.ms - ob.ms) <= 300000
