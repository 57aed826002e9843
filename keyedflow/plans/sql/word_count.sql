-- Global word count over the text topic: distinct (partition, offset) records,
-- null values and negative timestamps skipped, lower-cased text split on runs of
-- characters other than ASCII letters, digits and underscore; a leading empty
-- token is kept when the text has a separator and some word character, or is empty.
WITH recs AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", value
    FROM word_topic
), txt AS (
    -- U+0130 lower-cases to 'i' and a combining dot under the full Unicode mapping.
    SELECT lower(replace(coalesce(try(decode(value)),
                                  regexp_replace(replace(CAST(value AS VARCHAR), '\xC4\xB0', 'i '),
                                                 '\\x[0-9A-Fa-f]{2}', ' ', 'g')),
                         chr(304), 'i' || chr(775))) AS t
    FROM recs
    WHERE value IS NOT NULL AND epoch_ms("timestamp") >= 0
), parts AS (
    SELECT t, string_split_regex(t, '[^a-z0-9_]+') AS arr FROM txt
), toks AS (
    SELECT unnest(arr) AS token, generate_subscripts(arr, 1) - 1 AS pos, len(arr) AS n,
           regexp_matches(t, '[a-z0-9_]') AS any_word
    FROM parts
)
SELECT token AS word, CAST(count(*) AS BIGINT) AS count
FROM toks
WHERE token <> '' OR (pos = 0 AND (n = 1 OR any_word))
GROUP BY token
