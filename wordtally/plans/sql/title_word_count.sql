-- Occurrences of every word of the article titles.
WITH raw AS (SELECT unnest(regexp_split_to_array(title, '[ \t\n\x0B\f\r]+')) AS token FROM articles),
norm AS (SELECT regexp_replace(lower(token), '[^a-z0-9_]', '', 'g') AS word FROM raw)
SELECT word, count(*) AS "count" FROM norm WHERE word <> '' GROUP BY word
