-- use: ad_facts
SELECT start_date AS date, ad_id, owner,
  coalesce(arg_max(ad_name, (end_date, ad_name)) FILTER (WHERE ad_name <> ''), '') AS ad_name,
  max(campaign_name) AS campaign_name, max(segment_code) AS segment_code, max(segment_name) AS segment_name,
  max(post_id) AS post_id, max(thumbnail_url) AS thumbnail_url, max(content) AS content, bool_or(is_active) AS is_active,
  sum(spend)::DOUBLE AS spend, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
  sum(reach)::BIGINT AS reach, sum(messages)::BIGINT AS messages, sum(comments)::BIGINT AS comments,
  sum(video_views)::BIGINT AS video_views, sum(thruplay)::BIGINT AS thruplay
FROM facts GROUP BY ALL
