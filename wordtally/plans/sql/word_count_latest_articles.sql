-- All-word counts over each article's latest delivery (rows equal in id and arrival are copies).
WITH latest AS (SELECT article_id, arg_max(description, ingested_at) AS description FROM articles GROUP BY article_id),
raw AS (SELECT unnest(regexp_split_to_array(description, '[ \t\n\x0B\f\r]+')) AS token FROM latest),
norm AS (SELECT regexp_replace(lower(token), '[^a-z0-9_]', '', 'g') AS word FROM raw)
SELECT word, count(*) AS "count" FROM norm WHERE word <> '' GROUP BY word
