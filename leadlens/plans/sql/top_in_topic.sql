-- use: keyword_trends
WITH busiest AS (SELECT topic FROM kt GROUP BY topic ORDER BY count(*) DESC, topic LIMIT 1)
SELECT market, key, max(age_hours) AS age_hours, max(traffic) AS traffic
FROM kt WHERE topic = (SELECT topic FROM busiest)
GROUP BY market, key
ORDER BY age_hours DESC, traffic DESC NULLS LAST, key, market LIMIT 15
