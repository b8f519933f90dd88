-- Each distinct raw piece with its normalized word.
SELECT token, regexp_replace(lower(token), '[^a-z0-9_]', '', 'g') AS word
FROM (SELECT DISTINCT unnest(regexp_split_to_array(description, '[ \t\n\x0B\f\r]+')) AS token FROM articles) WHERE token <> ''
