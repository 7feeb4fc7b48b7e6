-- use: breakdowns
SELECT * FROM breakdowns WHERE ad_id <> ''
