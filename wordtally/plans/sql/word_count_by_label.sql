-- Occurrences of every word per topic label.
WITH raw AS (SELECT label, unnest(regexp_split_to_array(description, '[ \t\n\x0B\f\r]+')) AS token FROM articles),
norm AS (SELECT label, regexp_replace(lower(token), '[^a-z0-9_]', '', 'g') AS word FROM raw)
SELECT label, word, count(*) AS "count" FROM norm WHERE word <> '' GROUP BY label, word
