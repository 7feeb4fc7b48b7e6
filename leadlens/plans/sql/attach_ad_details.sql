-- use: ad_dim
SELECT ad_id, status, effective_status, is_active, has_details FROM ad_dim
