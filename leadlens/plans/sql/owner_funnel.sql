-- use: owner_funnel_rows
SELECT * FROM owner_funnel_rows
