-- use: lead_parse
SELECT * FROM centre_leads
