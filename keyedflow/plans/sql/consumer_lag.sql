-- Per group and partition: latest commit, log end offset, lag and distinct records behind.
WITH commits AS (
    SELECT DISTINCT * FROM offset_commits
), latest AS (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
                                 ORDER BY commit_ts DESC, committed_offset DESC) AS rn
    FROM commits
), offs AS (
    SELECT DISTINCT 'text_lines_in' AS topic, partition, "offset" FROM word_topic
    UNION ALL SELECT DISTINCT 'org_pkc' AS topic, partition, "offset" FROM org_pkc_topic
), ends AS (
    SELECT topic, partition, max("offset") + 1 AS log_end_offset FROM offs GROUP BY 1, 2
)
SELECT l.group_id, l.topic, l.partition, l.committed_offset, l.commit_ts, e.log_end_offset,
       e.log_end_offset - l.committed_offset AS lag,
       CAST((SELECT count(*) FROM offs o WHERE o.topic = l.topic AND o.partition = l.partition
                                         AND o."offset" >= l.committed_offset) AS BIGINT) AS records_behind
FROM latest l LEFT JOIN ends e ON e.topic = l.topic AND e.partition = l.partition
WHERE rn = 1
