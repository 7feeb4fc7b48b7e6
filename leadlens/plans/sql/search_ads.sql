-- use: ad_facts
SELECT start_date, account_id, ad_id, ad_name, spend FROM facts
WHERE contains(lower(ad_name), 'video') OR contains(lower(campaign_name), 'mess') OR contains(lower(content), 'ưu đãi')
