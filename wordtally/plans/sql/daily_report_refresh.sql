-- All-word counts per UTC publication day, with how many arrival dates its rows have and the last of them.
WITH dated AS (SELECT CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS arrived, description FROM articles WHERE published_at IS NOT NULL AND ingested_at IS NOT NULL),
runs AS (SELECT day, count(DISTINCT arrived) AS revision, max(arrived) AS run_date FROM dated GROUP BY day),
raw AS (SELECT day, unnest(regexp_split_to_array(description, '[ \t\n\x0B\f\r]+')) AS token FROM dated),
norm AS (SELECT day, regexp_replace(lower(token), '[^a-z0-9_]', '', 'g') AS word FROM raw)
SELECT day, word, count(*) AS "count", revision, run_date FROM norm JOIN runs USING (day) WHERE word <> '' GROUP BY day, word, revision, run_date
