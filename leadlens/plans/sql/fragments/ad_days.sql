-- use: ad_facts
ad_days AS (
  SELECT start_date AS date, ad_id, owner,
    coalesce(arg_max(ad_name, (end_date, ad_name)) FILTER (WHERE ad_name <> ''), '') AS ad_name,
    max(segment_name) AS segment_name, max(content) AS content,
    sum(spend) AS spend, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(messages) AS messages,
    sum(comments) AS comments, sum(video_views) AS video_views, sum(thruplay) AS thruplay
  FROM facts GROUP BY ALL
)
