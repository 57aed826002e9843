-- Per-partition word counts dumped at each tick: the partition's first record, or a record
-- that moves stream time (running max timestamp in offset order) into a new second.
WITH recs AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", epoch_ms("timestamp") AS ms, value
    FROM word_topic
), timed AS (
    SELECT *, max(ms) OVER (PARTITION BY partition ORDER BY "offset"
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st
    FROM recs WHERE ms >= 0
), flagged AS (
    SELECT *, lag(st) OVER (PARTITION BY partition ORDER BY "offset") AS pst FROM timed
), ticks AS (
    SELECT partition, "offset" AS tick_offset, st AS tick_ms FROM flagged
    WHERE pst IS NULL OR floor(st / 1000) > floor(pst / 1000)
), txt AS (
    SELECT partition, "offset",
           lower(replace(coalesce(try(decode(value)),
                                  regexp_replace(replace(CAST(value AS VARCHAR), '\xC4\xB0', 'i '),
                                                 '\\x[0-9A-Fa-f]{2}', ' ', 'g')),
                         chr(304), 'i' || chr(775))) AS t
    FROM timed WHERE value IS NOT NULL
), parts AS (
    SELECT partition, "offset", t, string_split_regex(t, '[^a-z0-9_]+') AS arr FROM txt
), toks AS (
    SELECT partition, "offset", unnest(arr) AS token, generate_subscripts(arr, 1) - 1 AS pos,
           len(arr) AS n, regexp_matches(t, '[a-z0-9_]') AS any_word
    FROM parts
), kept AS (
    SELECT partition, "offset", token FROM toks WHERE token <> '' OR (pos = 0 AND (n = 1 OR any_word))
)
SELECT k.partition, make_timestamp(t.tick_ms * 1000) AS tick_ts, k.token AS word,
       CAST(count(*) AS BIGINT) AS count
FROM ticks t JOIN kept k ON k.partition = t.partition AND k."offset" <= t.tick_offset
GROUP BY k.partition, t.tick_ms, k.token
