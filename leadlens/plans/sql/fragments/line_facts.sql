-- use: ad_facts
clinic_facts AS (
  SELECT * FROM facts WHERE segment_code IS NULL OR segment_code = '' OR segment_code NOT IN ('Brand', 'BA', 'VT')
),
ad_sums AS (
  SELECT start_date AS date, segment_code, owner, sum(spend) AS spend, sum(clicks) AS clicks,
         sum(impressions) AS impressions, sum(reach) AS reach, sum(messages) AS messages, sum(comments) AS comments,
         count(DISTINCT ad_id) AS ads
  FROM facts GROUP BY ALL
)
