-- How many records have each number of words.
WITH per AS (
  SELECT coalesce(len(list_filter(
           list_transform(regexp_split_to_array(description, '[ \t\n\x0B\f\r]+'),
                          lambda x: regexp_replace(lower(x), '[^a-z0-9_]', '', 'g')),
           lambda x: x <> '')), 0)::BIGINT AS n_words
  FROM articles)
SELECT n_words, count(*) AS n_records FROM per GROUP BY n_words
