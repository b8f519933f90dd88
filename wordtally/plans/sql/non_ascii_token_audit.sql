-- Pieces holding non-ASCII characters, their word and occurrences.
SELECT token, regexp_replace(lower(token), '[^a-z0-9_]', '', 'g') AS word, count(*) AS "count"
FROM (SELECT unnest(regexp_split_to_array(description, '[ \t\n\x0B\f\r]+')) AS token FROM articles)
WHERE regexp_matches(token, '[^\x00-\x7F]') GROUP BY token
