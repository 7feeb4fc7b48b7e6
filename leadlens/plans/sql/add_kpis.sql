-- use: line_facts
-- use: lead_sums
WITH a AS (
  SELECT date, segment_code, round(sum(spend) * 10000)::HUGEINT AS sp4, sum(clicks) AS clicks,
         sum(impressions) AS impressions, sum(messages) AS messages
  FROM ad_sums GROUP BY ALL
),
l AS (
  SELECT date, segment_code, sum(phones) AS phones, sum(customers) AS customers,
         round(sum(revenue) * 10000)::HUGEINT AS rv4
  FROM lead_sums GROUP BY ALL
),
j AS (
  SELECT coalesce(a.date, l.date) AS date, coalesce(a.segment_code, l.segment_code) AS segment_code,
         coalesce(a.sp4, 0) AS sp4, coalesce(a.clicks, 0) AS clicks, coalesce(a.impressions, 0) AS impressions,
         coalesce(a.messages, 0) AS messages, coalesce(l.phones, 0) AS phones,
         coalesce(l.customers, 0) AS customers, coalesce(l.rv4, 0) AS rv4
  FROM a FULL OUTER JOIN l ON a.date = l.date AND a.segment_code = l.segment_code
)
SELECT date, segment_code,
  CASE WHEN impressions > 0 THEN ((sp4 * 1000 * 2 + impressions * 10000) // (2 * impressions * 10000))::DOUBLE END AS cpm,
  CASE WHEN clicks > 0 THEN ((sp4 * 2 + clicks * 10000) // (2 * clicks * 10000))::DOUBLE END AS cpc,
  CASE WHEN impressions > 0 THEN ((clicks::HUGEINT * 10000 * 2 + impressions) // (2 * impressions))::DOUBLE / 10000 END AS ctr,
  CASE WHEN messages > 0 THEN ((sp4 * 2 + messages * 10000) // (2 * messages * 10000))::DOUBLE END AS cp_mes,
  CASE WHEN phones > 0 THEN ((sp4 * 2 + phones * 10000) // (2 * phones * 10000))::DOUBLE END AS cp_lead,
  CASE WHEN sp4 > 0 THEN ((rv4 * 100 * 100 * 2 + sp4) // (2 * sp4))::DOUBLE / 100 END AS roi_percent,
  CASE WHEN customers > 0 THEN ((rv4 * 2 + customers * 10000) // (2 * customers * 10000))::DOUBLE END AS arpu,
  CASE WHEN phones > 0 THEN (sp4 // (phones * 10000))::BIGINT END AS spend_per_sdt,
  CASE WHEN customers > 0 THEN (sp4 // (customers * 10000))::BIGINT END AS spend_per_kh
FROM j
