-- Raw whitespace-separated pieces of each description.
SELECT article_id, token FROM (SELECT article_id, unnest(regexp_split_to_array(description, '[ \t\n\x0B\f\r]+')) AS token FROM articles) WHERE token <> ''
