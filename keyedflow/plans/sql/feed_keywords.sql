-- Per record key of the text topic, the ten words with the greatest count * ln(feeds / feeds with the word).
WITH recs AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", key, value
    FROM word_topic
), txt AS (
    -- U+0130 lower-cases to 'i' and a combining dot under the full Unicode mapping.
    SELECT try(decode(key)) AS feed, lower(replace(coalesce(try(decode(value)),
                                  regexp_replace(replace(CAST(value AS VARCHAR), '\xC4\xB0', 'i '),
                                                 '\\x[0-9A-Fa-f]{2}', ' ', 'g')),
                         chr(304), 'i' || chr(775))) AS t
    FROM recs
    WHERE key IS NOT NULL AND value IS NOT NULL AND epoch_ms("timestamp") >= 0
), parts AS (
    SELECT feed, unnest(string_split_regex(t, '[^a-z0-9_]+')) AS word FROM txt
), counts AS (
    SELECT feed, word, count(*) AS count FROM parts WHERE word <> '' GROUP BY feed, word
), scored AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS feeds,
           round(count * ln((SELECT count(DISTINCT feed) FROM counts) / count(*) OVER (PARTITION BY word)), 6) AS score
    FROM counts
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY score DESC, word) AS rank FROM scored WHERE score > 0
)
SELECT feed, rank, word, count, feeds, score FROM ranked WHERE rank <= 10
