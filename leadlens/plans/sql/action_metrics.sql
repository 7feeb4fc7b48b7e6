SELECT account_id, fetched_at, ad_id, date_start, breakdown_type,
  coalesce(list_sum(list_transform(list_filter(actions, lambda a: a.action_type IN ('messaging_first_reply', 'onsite_conversion.messaging_first_reply')), lambda a: coalesce(trunc(TRY_CAST(a.value AS DOUBLE))::BIGINT, 0))), 0)::BIGINT AS messages,
  coalesce(list_sum(list_transform(list_filter(actions, lambda a: a.action_type = 'comment'), lambda a: coalesce(trunc(TRY_CAST(a.value AS DOUBLE))::BIGINT, 0))), 0)::BIGINT AS comments,
  coalesce(list_sum(list_transform(list_filter(actions, lambda a: a.action_type = 'video_view'), lambda a: coalesce(trunc(TRY_CAST(a.value AS DOUBLE))::BIGINT, 0))), 0)::BIGINT AS video_views,
  coalesce(list_sum(list_transform(video_p25_watched_actions, lambda a: coalesce(trunc(TRY_CAST(a.value AS DOUBLE))::BIGINT, 0))), 0)::BIGINT AS video_25,
  coalesce(list_sum(list_transform(video_p50_watched_actions, lambda a: coalesce(trunc(TRY_CAST(a.value AS DOUBLE))::BIGINT, 0))), 0)::BIGINT AS video_50,
  coalesce(list_sum(list_transform(video_p75_watched_actions, lambda a: coalesce(trunc(TRY_CAST(a.value AS DOUBLE))::BIGINT, 0))), 0)::BIGINT AS video_75,
  coalesce(list_sum(list_transform(video_p95_watched_actions, lambda a: coalesce(trunc(TRY_CAST(a.value AS DOUBLE))::BIGINT, 0))), 0)::BIGINT AS video_95,
  coalesce(list_sum(list_transform(video_p100_watched_actions, lambda a: coalesce(trunc(TRY_CAST(a.value AS DOUBLE))::BIGINT, 0))), 0)::BIGINT AS video_100,
  coalesce(list_sum(list_transform(video_thruplay_watched_actions, lambda a: coalesce(trunc(TRY_CAST(a.value AS DOUBLE))::BIGINT, 0))), 0)::BIGINT AS thruplay
FROM ad_insights
