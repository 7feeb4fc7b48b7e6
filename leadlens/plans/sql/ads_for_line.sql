-- use: ad_facts
SELECT 'retail' AS line, start_date, ad_id, segment_code, spend FROM facts WHERE segment_code IN ('VT', 'BA')
UNION ALL
SELECT 'clinic', start_date, ad_id, segment_code, spend FROM facts
WHERE segment_code IS NULL OR segment_code = '' OR segment_code NOT IN ('Brand', 'BA', 'VT')
