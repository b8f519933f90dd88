-- Each latest all-word report against the corpus's previous run date, word by word.
WITH h AS (SELECT report_id, any_value(corpus) AS corpus, any_value(prefix) AS prefix, any_value(run_date) AS run_date, max(written_at) AS written_at FROM published_reports GROUP BY report_id),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY corpus, prefix, run_date ORDER BY written_at DESC, report_id DESC) AS rn FROM h) WHERE rn = 1),
d AS (SELECT report_id, word, max("count") AS "count" FROM published_reports GROUP BY report_id, word),
targets(word) AS (VALUES ('president'), ('the'), ('asia')),
la AS (SELECT corpus, run_date, report_id, lag(run_date) OVER (PARTITION BY corpus ORDER BY run_date) AS prev_run_date,
              lag(report_id) OVER (PARTITION BY corpus ORDER BY run_date) AS prev_id FROM latest WHERE prefix = 'word_count_all'),
steps AS (SELECT * FROM la WHERE prev_run_date IS NOT NULL),
cur AS (SELECT s.corpus, s.run_date, d.word, d."count" FROM steps s JOIN d ON d.report_id = s.report_id),
prev AS (SELECT s.corpus, s.run_date, d.word, d."count" AS prev_count FROM steps s JOIN d ON d.report_id = s.prev_id),
b AS (SELECT coalesce(c.corpus, p.corpus) AS corpus, coalesce(c.run_date, p.run_date) AS run_date, coalesce(c.word, p.word) AS word,
             coalesce(c."count", 0)::BIGINT AS "count", coalesce(p.prev_count, 0)::BIGINT AS prev_count
      FROM cur c FULL OUTER JOIN prev p ON c.corpus = p.corpus AND c.run_date = p.run_date AND c.word = p.word)
SELECT b.corpus, b.run_date, s.prev_run_date, b.word, b."count", b.prev_count, b."count" - b.prev_count AS change
FROM b JOIN steps s USING (corpus, run_date)
