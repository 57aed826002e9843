-- Per group, topic partition and minute: commits, last committed offset and its advance.
WITH commits AS (
    SELECT DISTINCT * FROM offset_commits
), per_minute AS (
    SELECT group_id, topic, partition, date_trunc('minute', commit_ts) AS minute,
           CAST(count(*) AS BIGINT) AS commits,
           arg_max(committed_offset, (commit_ts, committed_offset)) AS last_offset
    FROM commits GROUP BY 1, 2, 3, 4
)
SELECT *, last_offset - lag(last_offset) OVER (PARTITION BY group_id, topic, partition ORDER BY minute) AS advance
FROM per_minute
