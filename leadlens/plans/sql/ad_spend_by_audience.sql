-- use: breakdowns
WITH s AS (
  SELECT breakdown_type, segment_code,
    CASE WHEN breakdown_type = 'age_gender' THEN coalesce(age, '') || ' ' || coalesce(gender, '') ELSE coalesce(region, '') END AS slice,
    sum(spend) AS spend, sum(messages)::BIGINT AS messages, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions
  FROM breakdowns WHERE ad_id <> '' GROUP BY ALL
)
SELECT breakdown_type, segment_code, slice, spend::DOUBLE AS spend, messages, clicks, impressions,
  CASE WHEN sum(spend) OVER (PARTITION BY breakdown_type, segment_code) > 0
       THEN spend / sum(spend) OVER (PARTITION BY breakdown_type, segment_code) END AS share
FROM s
