-- Records of the org-to-pkc topic at or after the busiest group's latest commit per partition.
WITH busiest AS (
    SELECT group_id FROM offset_commits GROUP BY group_id ORDER BY count(*) DESC, group_id LIMIT 1
), pos AS (
    SELECT partition, arg_max(committed_offset, (commit_ts, committed_offset)) AS pos
    FROM (SELECT DISTINCT * FROM offset_commits)
    WHERE topic = 'org_pkc' AND group_id = (SELECT group_id FROM busiest)
    GROUP BY partition
), recs AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", key, value, "timestamp" FROM org_pkc_topic
)
SELECT r.partition, r."offset", try(decode(r.key)) AS key, try(decode(r.value)) AS value, r."timestamp"
FROM recs r LEFT JOIN pos p USING (partition)
WHERE p.pos IS NULL OR r."offset" >= p.pos
