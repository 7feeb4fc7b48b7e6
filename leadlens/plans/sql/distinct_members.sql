-- use: ad_facts
-- use: lead_table
WITH a AS (SELECT DISTINCT owner, segment_code, true AS in_ads FROM facts),
l AS (SELECT DISTINCT owner, segment_code, true AS in_leads FROM lead_table)
SELECT coalesce(a.owner, l.owner) AS owner, coalesce(a.segment_code, l.segment_code) AS segment_code,
  CASE WHEN a.in_ads AND l.in_leads THEN 'both' WHEN a.in_ads THEN 'ads' ELSE 'leads' END AS "from"
FROM a FULL OUTER JOIN l ON a.owner IS NOT DISTINCT FROM l.owner AND a.segment_code IS NOT DISTINCT FROM l.segment_code
