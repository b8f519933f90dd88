-- Per feed: text, label and time problems, repeated rows and extra ids.
WITH w AS (
  SELECT *, coalesce(len(list_filter(
           list_transform(regexp_split_to_array(description, '[ \t\n\x0B\f\r]+'),
                          lambda x: regexp_replace(lower(x), '[^a-z0-9_]', '', 'g')),
           lambda x: x <> '')), 0) AS n_words
  FROM articles)
SELECT feed,
  count(*) AS n_records,
  count(*) FILTER (WHERE description IS NULL) AS n_null_description,
  count(*) FILTER (WHERE description IS NOT NULL AND regexp_full_match(description, '[ \t\n\x0B\f\r]*')) AS n_blank_description,
  count(*) FILTER (WHERE n_words = 0) AS n_no_words,
  count(*) FILTER (WHERE label IS NULL) AS n_null_label,
  count(*) FILTER (WHERE label IS NOT NULL AND label NOT IN (1, 2, 3, 4)) AS n_bad_label,
  count(*) FILTER (WHERE published_at IS NULL) AS n_null_published,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM articles a WHERE a.feed = w.feed)) AS n_repeated_rows,
  count(*) - count(DISTINCT article_id) AS n_extra_ids
FROM w GROUP BY feed
