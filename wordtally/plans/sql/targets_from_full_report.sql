-- Each latest all-word report restricted to the default targets.
WITH h AS (SELECT report_id, any_value(corpus) AS corpus, any_value(prefix) AS prefix, any_value(run_date) AS run_date, max(written_at) AS written_at FROM published_reports GROUP BY report_id),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY corpus, prefix, run_date ORDER BY written_at DESC, report_id DESC) AS rn FROM h) WHERE rn = 1),
d AS (SELECT report_id, word, max("count") AS "count" FROM published_reports GROUP BY report_id, word),
targets(word) AS (VALUES ('president'), ('the'), ('asia'))
SELECT l.corpus, l.run_date, d.word, d."count" FROM latest l JOIN d USING (report_id)
WHERE l.prefix = 'word_count_all' AND d.word IN (SELECT word FROM targets)
