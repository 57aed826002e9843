-- Commits below the greatest offset the group committed strictly earlier on that partition.
WITH commits AS (
    SELECT DISTINCT group_id, topic, partition, commit_ts, committed_offset FROM offset_commits
), prev AS (
    SELECT c.*, (SELECT max(p.committed_offset) FROM commits p
                 WHERE p.group_id = c.group_id AND p.topic = c.topic AND p.partition = c.partition
                   AND p.commit_ts < c.commit_ts) AS previous_max
    FROM commits c
)
SELECT group_id, topic, partition, commit_ts, committed_offset, previous_max,
       previous_max - committed_offset AS rewound
FROM prev WHERE committed_offset < previous_max
