-- use: attribution
SELECT phone, ad_id, subscriber_id, source_id FROM last_touch
