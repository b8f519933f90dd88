-- Records, word occurrences, distinct words and target occurrences per feed.
WITH raw AS (SELECT feed, unnest(regexp_split_to_array(description, '[ \t\n\x0B\f\r]+')) AS token FROM articles),
norm AS (SELECT feed, regexp_replace(lower(token), '[^a-z0-9_]', '', 'g') AS word FROM raw),
fw AS (SELECT feed, word, count(*) AS c FROM norm WHERE word <> '' GROUP BY feed, word),
per AS (SELECT feed, sum(c)::BIGINT AS n_tokens, count(*) AS n_words,
               coalesce(sum(c) FILTER (WHERE word IN ('president', 'the', 'asia')), 0)::BIGINT AS n_target_tokens FROM fw GROUP BY feed)
SELECT r.feed, r.n_records, coalesce(p.n_tokens, 0)::BIGINT AS n_tokens, coalesce(p.n_words, 0)::BIGINT AS n_words,
       coalesce(p.n_target_tokens, 0)::BIGINT AS n_target_tokens
FROM (SELECT feed, count(*) AS n_records FROM articles GROUP BY feed) r LEFT JOIN per p USING (feed)
