-- A version starts at each delivery whose content differs from the delivery before it.
WITH deliveries AS (SELECT DISTINCT * FROM articles),
compared AS (
  SELECT *, row_number() OVER w AS n, lag({'f': feed, 't': title, 'd': description, 'l': label, 'p': published_at}) OVER w AS before
  FROM deliveries WINDOW w AS (PARTITION BY article_id ORDER BY ingested_at)),
starts AS (SELECT * FROM compared WHERE n = 1 OR before IS DISTINCT FROM {'f': feed, 't': title, 'd': description, 'l': label, 'p': published_at})
SELECT article_id, row_number() OVER w AS version, feed, title, description, label, published_at, ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY article_id ORDER BY ingested_at)
