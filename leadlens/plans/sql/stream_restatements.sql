-- use: ad_facts
SELECT start_date, account_id, ad_id, spend, messages, comments, clicks, impressions FROM facts
