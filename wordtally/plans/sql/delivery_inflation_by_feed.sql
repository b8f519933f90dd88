-- Per feed: rows and words as delivered against each article's latest delivery.
WITH n AS (
  SELECT *, coalesce(len(list_filter(
           list_transform(regexp_split_to_array(description, '[ \t\n\x0B\f\r]+'),
                          lambda x: regexp_replace(lower(x), '[^a-z0-9_]', '', 'g')),
           lambda x: x <> '')), 0) AS n_words
  FROM articles),
all_rows AS (SELECT feed, count(*) AS n_rows, sum(n_words)::BIGINT AS n_tokens FROM n GROUP BY feed),
latest AS (SELECT article_id, arg_max(feed, ingested_at) AS feed, arg_max(n_words, ingested_at) AS n_words FROM n GROUP BY article_id),
latest_rows AS (SELECT feed, count(*) AS n_latest_rows, sum(n_words)::BIGINT AS n_latest_tokens FROM latest GROUP BY feed)
SELECT a.feed, a.n_rows, coalesce(l.n_latest_rows, 0)::BIGINT AS n_latest_rows, a.n_tokens,
       coalesce(l.n_latest_tokens, 0)::BIGINT AS n_latest_tokens, a.n_tokens / l.n_latest_tokens::DOUBLE AS token_inflation
FROM all_rows a LEFT JOIN latest_rows l USING (feed)
