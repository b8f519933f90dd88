-- Records, word occurrences, distinct words and default-target occurrences.
WITH raw AS (SELECT article_id, unnest(regexp_split_to_array(description, '[ \t\n\x0B\f\r]+')) AS token FROM articles),
norm AS (SELECT article_id, token, regexp_replace(lower(token), '[^a-z0-9_]', '', 'g') AS word FROM raw),
words AS (SELECT article_id, word FROM norm WHERE word <> ''),
counts AS (SELECT word, count(*) AS "count" FROM words GROUP BY word)
SELECT (SELECT count(*) FROM articles) AS n_records,
       (SELECT count(*) FROM words) AS n_tokens,
       (SELECT count(*) FROM counts) AS n_words,
       (SELECT CAST(coalesce(sum("count"), 0) AS BIGINT) FROM counts WHERE word IN ('president', 'the', 'asia')) AS n_target_tokens
