-- use: keyword_trends
WITH topics AS (
  SELECT DISTINCT topic FROM match_rules WHERE rule_set = 'keyword_topic' AND topic IS NOT NULL
  UNION SELECT 'other'
)
SELECT t.topic, count(k.topic)::BIGINT AS sightings
FROM topics t LEFT JOIN (SELECT kt.topic FROM kt, kt_day WHERE kt.local_day = kt_day.day) k ON k.topic = t.topic
GROUP BY t.topic
