-- Normalized targets of every list that never occur in the descriptions.
WITH raw AS (SELECT unnest(regexp_split_to_array(description, '[ \t\n\x0B\f\r]+')) AS token FROM articles),
counts AS (SELECT regexp_replace(lower(token), '[^a-z0-9_]', '', 'g') AS word, count(*) AS "count" FROM raw GROUP BY 1),
targets AS (SELECT DISTINCT list_id, regexp_replace(lower(word), '[^a-z0-9_]', '', 'g') AS target
            FROM target_words WHERE word IS NOT NULL)
SELECT list_id, target FROM targets WHERE target <> '' AND target NOT IN (SELECT word FROM counts WHERE word <> '')
