-- use: breakdowns
-- use: ad_facts
WITH slices AS (
  SELECT start_date AS date, breakdown_type, segment_code, age, gender, region, sum(spend) AS spend,
    sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, sum(messages)::BIGINT AS messages
  FROM breakdowns WHERE ad_id <> '' GROUP BY ALL
),
plain AS (SELECT start_date AS date, segment_code, sum(spend) AS spend FROM facts GROUP BY ALL),
all_rows AS (
  SELECT * FROM slices
  UNION ALL
  SELECT p.date, k.kind, p.segment_code, NULL, NULL, NULL, 0.0, 0, 0, 0
  FROM plain p CROSS JOIN (VALUES ('age_gender'), ('region')) k(kind)
  WHERE NOT EXISTS (SELECT 1 FROM slices s WHERE s.date = p.date AND s.breakdown_type = k.kind
                    AND s.segment_code IS NOT DISTINCT FROM p.segment_code)
),
compared AS (
  SELECT a.*, coalesce(p.spend, 0.0) AS fact_spend,
    round(sum(a.spend) OVER (PARTITION BY a.date, a.breakdown_type, a.segment_code) - coalesce(p.spend, 0.0), 2) AS spend_gap
  FROM all_rows a LEFT JOIN plain p ON p.date = a.date AND p.segment_code IS NOT DISTINCT FROM a.segment_code
)
SELECT date, breakdown_type, segment_code, age, gender, region, spend, impressions, clicks, messages, fact_spend,
  spend_gap, spend_gap = 0 AS adds_up
FROM compared
