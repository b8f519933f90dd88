-- Default-target occurrences per UTC publication day.
WITH raw AS (SELECT CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS day, unnest(regexp_split_to_array(description, '[ \t\n\x0B\f\r]+')) AS token FROM articles),
norm AS (SELECT day, regexp_replace(lower(token), '[^a-z0-9_]', '', 'g') AS word FROM raw)
SELECT day, word, count(*) AS "count" FROM norm WHERE word IN ('president', 'the', 'asia') GROUP BY day, word
