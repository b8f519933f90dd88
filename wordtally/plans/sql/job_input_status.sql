-- Per log file and input: runs, successes, failures and the last attempt's outcome.
WITH p AS (
  SELECT log_file, line_no, line,
         regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} \S+ \[[^\]]*\] ?') AS stamped,
         CASE WHEN regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} \S+ \[[^\]]*\] ?')
              THEN strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') END AS ts,
         regexp_extract(line, '^\S+ \S+ (\S+) ', 1) AS level,
         regexp_extract(line, '^\S+ \S+ \S+ \[([^\]]*)\]', 1) AS job,
         regexp_extract(line, '^\S+ \S+ \S+ \[[^\]]*\] ?(.*)$', 1) AS message
  FROM job_logs),
m AS (SELECT *, max(CASE WHEN stamped AND starts_with(message, 'begin ') THEN line_no END)
                 OVER (PARTITION BY log_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS begin_line_no FROM p),
l AS (SELECT * FROM m WHERE begin_line_no IS NOT NULL),
runs AS (
  SELECT log_file, begin_line_no,
         max(job) FILTER (WHERE line_no = begin_line_no) AS job,
         max(regexp_extract(message, 'input=([^ ]*)', 1)) FILTER (WHERE line_no = begin_line_no) AS input,
         max(ts) FILTER (WHERE line_no = begin_line_no) AS started_at,
         arg_max(ts, line_no) FILTER (WHERE stamped) AS last_at,
         bool_or(stamped AND message = 'end ok') AS has_ok,
         bool_or(NOT stamped OR level = 'ERROR') AS has_error,
         arg_min(CAST(nullif(regexp_extract(message, 'records=(\d+)', 1), '') AS BIGINT), CASE WHEN regexp_matches(message, 'records=\d') THEN line_no END) AS records
  FROM l GROUP BY log_file, begin_line_no),
summary AS (
  SELECT log_file, begin_line_no, job, input, started_at, last_at,
         (epoch_us(last_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
         CASE WHEN has_ok THEN 'ok' WHEN has_error THEN 'error' ELSE 'stopped' END AS outcome, records
  FROM runs)
SELECT log_file, input, count(*) AS n_runs, count(*) FILTER (WHERE outcome = 'ok') AS n_ok,
       count(*) FILTER (WHERE outcome <> 'ok') AS n_failed, arg_max(outcome, begin_line_no) AS last_outcome
FROM summary GROUP BY log_file, input
