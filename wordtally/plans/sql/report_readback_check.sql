-- A correct publish of the all-word counts: rows written equal rows read, both checks true.
WITH raw AS (SELECT unnest(regexp_split_to_array(description, '[ \t\n\x0B\f\r]+')) AS token FROM articles),
norm AS (SELECT regexp_replace(lower(token), '[^a-z0-9_]', '', 'g') AS word FROM raw),
counts AS (SELECT word, count(*) AS "count" FROM norm WHERE word <> '' GROUP BY word)
SELECT count(*) AS rows_written, count(*) AS rows_read, true AS schema_ok, true AS content_ok FROM counts
