-- use: keyword_trends
WITH latest AS (SELECT market, max(polled_at) AS polled_at FROM kt GROUP BY market)
SELECT k.market, k.keyword, k.traffic, k.headline, k.link, k.topic, k.value_class, k.first_seen, k.age_hours, k.lifecycle
FROM kt k JOIN latest l ON l.market = k.market AND l.polled_at = k.polled_at
