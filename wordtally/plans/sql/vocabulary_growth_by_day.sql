-- New distinct words per UTC publication day and the running total.
WITH raw AS (SELECT CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS day, unnest(regexp_split_to_array(description, '[ \t\n\x0B\f\r]+')) AS token FROM articles WHERE published_at IS NOT NULL),
norm AS (SELECT day, regexp_replace(lower(token), '[^a-z0-9_]', '', 'g') AS word FROM raw),
dw AS (SELECT DISTINCT day, word FROM norm WHERE word <> ''),
firsts AS (SELECT word, min(day) AS day FROM dw GROUP BY word),
per AS (SELECT d.day, count(f.word) AS n_new_words FROM (SELECT DISTINCT day FROM dw) d LEFT JOIN firsts f USING (day) GROUP BY d.day)
SELECT day, n_new_words, sum(n_new_words) OVER (ORDER BY day)::BIGINT AS n_words_to_date FROM per
