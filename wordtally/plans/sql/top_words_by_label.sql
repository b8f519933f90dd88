-- The 20 most frequent words within each known topic label.
WITH raw AS (SELECT label, unnest(regexp_split_to_array(description, '[ \t\n\x0B\f\r]+')) AS token
             FROM articles WHERE label IN (SELECT label FROM categories)),
norm AS (SELECT label, regexp_replace(lower(token), '[^a-z0-9_]', '', 'g') AS word FROM raw),
c AS (SELECT label, word, count(*) AS "count" FROM norm WHERE word <> '' GROUP BY label, word),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY "count" DESC, word) AS rank FROM c)
SELECT r.label, k.name, CAST(r.rank AS INTEGER) AS rank, r.word, r."count"
FROM r JOIN categories k USING (label) WHERE r.rank <= 20
