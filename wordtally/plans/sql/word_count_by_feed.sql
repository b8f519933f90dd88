-- Occurrences of every word per feed.
WITH raw AS (SELECT feed, unnest(regexp_split_to_array(description, '[ \t\n\x0B\f\r]+')) AS token FROM articles),
norm AS (SELECT feed, regexp_replace(lower(token), '[^a-z0-9_]', '', 'g') AS word FROM raw)
SELECT feed, word, count(*) AS "count" FROM norm WHERE word <> '' GROUP BY feed, word
