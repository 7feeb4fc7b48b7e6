-- use: keyword_trends
SELECT key, topic, max(age_hours) AS age_hours FROM kt WHERE lifecycle = 'long'
GROUP BY key, topic ORDER BY age_hours DESC, key, topic LIMIT 15
