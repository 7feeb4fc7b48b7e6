-- use: lead_parse
SELECT 'owner_page' AS layout, source_id, tab, row_no, lead_date, phone, ad_id, revenue FROM page_leads
UNION ALL SELECT 'retail', source_id, tab, row_no, lead_date, phone, ad_id, revenue FROM retail_leads
UNION ALL SELECT 'centre', source_id, tab, row_no, lead_date, phone, NULL, NULL FROM centre_leads
