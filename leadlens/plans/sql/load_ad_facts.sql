-- use: ad_facts
SELECT * FROM facts
