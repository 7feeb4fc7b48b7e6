-- use: trend_feed
WITH a AS (
  SELECT market, key, min(first_seen) AS first_seen, max(polled_at) AS last_seen, count(*)::BIGINT AS sightings,
         count(DISTINCT polled_at)::BIGINT AS polls
  FROM keyword_aged GROUP BY ALL
),
b AS (
  SELECT *, greatest(1, ((epoch(last_seen) - epoch(first_seen))::BIGINT // 60 * 2 + 60) // 120 + 1)::BIGINT AS age_hours FROM a
)
SELECT *, CASE WHEN age_hours < 24 THEN 'short' WHEN age_hours < 168 THEN 'medium' ELSE 'long' END AS lifecycle FROM b
