-- use: ad_segment
SELECT account_id, campaign_name, segment_code, segment_name, owner FROM ad_segment
