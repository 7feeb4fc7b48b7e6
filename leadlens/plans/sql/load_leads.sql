-- use: lead_table
SELECT * FROM lead_table
