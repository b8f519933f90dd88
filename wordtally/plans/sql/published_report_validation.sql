-- Per report: size, repeated and conflicting words, total count, superseded flag.
WITH h AS (SELECT report_id, any_value(corpus) AS corpus, any_value(prefix) AS prefix, any_value(run_date) AS run_date, max(written_at) AS written_at FROM published_reports GROUP BY report_id),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY corpus, prefix, run_date ORDER BY written_at DESC, report_id DESC) AS rn FROM h) WHERE rn = 1),
d AS (SELECT report_id, word, max("count") AS "count" FROM published_reports GROUP BY report_id, word),
targets(word) AS (VALUES ('president'), ('the'), ('asia')),
pw AS (SELECT report_id, word, count(*) AS n, count(DISTINCT "count") AS nc FROM published_reports GROUP BY report_id, word),
ws AS (SELECT report_id, count(*) FILTER (WHERE n > 1) AS n_repeated_words, count(*) FILTER (WHERE nc > 1) AS n_conflicting_words FROM pw GROUP BY report_id),
rs AS (SELECT report_id, count(*) AS n_rows, sum("count")::BIGINT AS total_count FROM published_reports GROUP BY report_id)
SELECT h.report_id, h.corpus, h.prefix, h.run_date, h.written_at, rs.n_rows, ws.n_repeated_words, ws.n_conflicting_words, rs.total_count,
       h.report_id <> l.report_id AS superseded
FROM h JOIN rs USING (report_id) JOIN ws USING (report_id) JOIN latest l ON l.corpus = h.corpus AND l.prefix = h.prefix AND l.run_date = h.run_date
