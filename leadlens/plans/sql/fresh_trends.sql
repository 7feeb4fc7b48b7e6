-- use: keyword_trends
SELECT DISTINCT key, topic, traffic FROM kt, kt_day WHERE kt.local_day = kt_day.day AND lifecycle = 'short'
ORDER BY key, topic, traffic DESC NULLS LAST LIMIT 20
