-- The ten best articles (latest delivery of each) for every target list, by Okapi BM25.
WITH latest AS (SELECT article_id, arg_max(coalesce(description, ''), ingested_at) AS description FROM articles GROUP BY article_id),
norm AS (SELECT article_id, regexp_replace(lower(unnest(regexp_split_to_array(description, '[ \t\n\x0B\f\r]+'))), '[^a-z0-9_]', '', 'g') AS word FROM latest),
tokens AS (SELECT article_id, word FROM norm WHERE word <> ''),
lengths AS (SELECT article_id, count(*) AS l FROM tokens GROUP BY article_id),
uses AS (SELECT article_id, word, count(*) AS f FROM tokens GROUP BY article_id, word),
held AS (SELECT word, count(*) AS n FROM uses GROUP BY word),
totals AS (SELECT count(*) AS articles, avg(l) AS mean FROM lengths),
targets AS (SELECT DISTINCT list_id, regexp_replace(lower(word), '[^a-z0-9_]', '', 'g') AS word FROM target_words WHERE word IS NOT NULL),
scores AS (
  SELECT list_id, article_id, round(sum(ln(1 + (articles - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / mean)), 6) AS score
  FROM targets JOIN uses USING (word) JOIN held USING (word) JOIN lengths USING (article_id), totals GROUP BY list_id, article_id),
ranked AS (SELECT list_id, row_number() OVER (PARTITION BY list_id ORDER BY score DESC, article_id) AS rank, article_id, score FROM scores)
SELECT list_id, CAST(rank AS INTEGER) AS rank, article_id, score FROM ranked WHERE rank <= 10
