-- use: ad_facts
-- use: lead_table
SELECT 'ad_facts' AS "table", owner, segment_code, count(*)::BIGINT AS rows FROM facts GROUP BY ALL
UNION ALL
SELECT 'leads', owner, segment_code, count(*)::BIGINT FROM lead_table GROUP BY ALL
