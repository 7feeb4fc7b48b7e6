-- use: lead_parse
SELECT * FROM retail_leads
