-- Per corpus and date with both latest reports: target counts in each and whether they agree.
WITH h AS (SELECT report_id, any_value(corpus) AS corpus, any_value(prefix) AS prefix, any_value(run_date) AS run_date, max(written_at) AS written_at FROM published_reports GROUP BY report_id),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY corpus, prefix, run_date ORDER BY written_at DESC, report_id DESC) AS rn FROM h) WHERE rn = 1),
d AS (SELECT report_id, word, max("count") AS "count" FROM published_reports GROUP BY report_id, word),
targets(word) AS (VALUES ('president'), ('the'), ('asia')),
pairs AS (SELECT corpus, run_date, max(report_id) FILTER (WHERE prefix = 'word_count') AS t_id,
                 max(report_id) FILTER (WHERE prefix = 'word_count_all') AS a_id FROM latest GROUP BY corpus, run_date)
SELECT p.corpus, p.run_date, t.word, coalesce(dt."count", 0)::BIGINT AS target_count, coalesce(da."count", 0)::BIGINT AS all_count,
       coalesce(dt."count", 0) = coalesce(da."count", 0) AS consistent
FROM pairs p CROSS JOIN targets t
LEFT JOIN d dt ON dt.report_id = p.t_id AND dt.word = t.word
LEFT JOIN d da ON da.report_id = p.a_id AND da.word = t.word
WHERE p.t_id IS NOT NULL AND p.a_id IS NOT NULL
