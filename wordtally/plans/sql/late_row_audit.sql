-- Per feed: rows with a publication time, late rows (over one hour), early rows, max delay.
WITH d AS (SELECT feed, (epoch_us(ingested_at) - epoch_us(published_at)) / 1e6 AS delay
           FROM articles WHERE published_at IS NOT NULL)
SELECT feed, count(*) AS n_rows, count(*) FILTER (WHERE delay > 3600) AS n_late,
       count(*) FILTER (WHERE delay < 0) AS n_early, max(delay)::DOUBLE AS max_delay_seconds
FROM d GROUP BY feed
