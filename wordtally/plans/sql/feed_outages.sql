-- Silences of a feed that last over ten times its median gap between arrivals, ongoing ones included.
WITH arrivals AS (SELECT DISTINCT feed, ingested_at AS resumed_at FROM articles),
gaps AS (SELECT feed, lag(resumed_at) OVER (PARTITION BY feed ORDER BY resumed_at) AS silent_from, resumed_at FROM arrivals),
usual AS (SELECT feed, median(epoch_us(resumed_at) - epoch_us(silent_from)) AS micros FROM gaps WHERE silent_from IS NOT NULL GROUP BY feed),
silences AS (
  SELECT feed, silent_from, resumed_at, epoch_us(resumed_at) - epoch_us(silent_from) AS micros FROM gaps WHERE silent_from IS NOT NULL
  UNION ALL
  SELECT feed, max(resumed_at), NULL, epoch_us((SELECT max(resumed_at) FROM arrivals)) - epoch_us(max(resumed_at)) FROM arrivals GROUP BY feed)
SELECT feed, silent_from, s.resumed_at, s.micros / 1e6 AS silent_seconds FROM silences s JOIN usual u USING (feed) WHERE s.micros > 10 * u.micros
