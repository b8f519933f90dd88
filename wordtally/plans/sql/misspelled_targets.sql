-- Distinct words one or two edits away from a target of a list.
WITH norm AS (SELECT regexp_replace(lower(unnest(regexp_split_to_array(description, '[ \t\n\x0B\f\r]+'))), '[^a-z0-9_]', '', 'g') AS word FROM articles),
counted AS (SELECT word, count(*) AS "count" FROM norm WHERE word <> '' GROUP BY word),
targets AS (SELECT DISTINCT list_id, regexp_replace(lower(word), '[^a-z0-9_]', '', 'g') AS target FROM target_words WHERE word IS NOT NULL)
SELECT list_id, target, word, levenshtein(target, word) AS edits, "count" FROM targets JOIN counted ON levenshtein(target, word) BETWEEN 1 AND 2 WHERE target <> ''
