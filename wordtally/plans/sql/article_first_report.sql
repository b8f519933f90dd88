-- The earliest all-word report of an article's feed that was written at or after its arrival.
WITH reports AS (SELECT report_id, min(written_at) AS written_at, min(corpus) AS corpus FROM published_reports WHERE prefix = 'word_count_all' GROUP BY report_id),
found AS (
  SELECT a.article_id, a.ingested_at, arg_min({'id': r.report_id, 'at': r.written_at}, {'at': r.written_at, 'id': r.report_id}) AS report
  FROM (SELECT DISTINCT article_id, ingested_at, feed FROM articles) a
  LEFT JOIN reports r ON a.feed = regexp_replace(r.corpus, '^[^-]*-', '') AND r.written_at >= a.ingested_at
  GROUP BY a.article_id, a.ingested_at)
SELECT article_id, ingested_at, report.id AS report_id, report.at AS written_at FROM found
