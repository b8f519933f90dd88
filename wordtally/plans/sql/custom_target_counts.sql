-- Occurrences of every normalized target of every target list.
WITH raw AS (SELECT unnest(regexp_split_to_array(description, '[ \t\n\x0B\f\r]+')) AS token FROM articles),
counts AS (SELECT regexp_replace(lower(token), '[^a-z0-9_]', '', 'g') AS word, count(*) AS "count" FROM raw GROUP BY 1),
targets AS (SELECT DISTINCT list_id, regexp_replace(lower(word), '[^a-z0-9_]', '', 'g') AS target
            FROM target_words WHERE word IS NOT NULL)
SELECT t.list_id, t.target, c."count" FROM targets t JOIN counts c ON c.word = t.target WHERE t.target <> ''
