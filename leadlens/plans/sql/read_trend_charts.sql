SELECT market, polled_at, kind, rank,
  CASE kind WHEN 'hashtag' THEN hashtag_name WHEN 'sound' THEN title ELSE coalesce(nick_name, nickname) END AS name,
  CASE WHEN kind = 'sound' THEN author END AS author,
  CASE kind WHEN 'creator' THEN coalesce(tt_link, link)
            WHEN 'sound' THEN coalesce(link, CASE WHEN clip_id IS NOT NULL THEN 'https://www.tiktok.com/music/x-' || clip_id END) END AS link,
  CASE kind WHEN 'hashtag' THEN video_views WHEN 'creator' THEN follower_cnt END AS metric_1,
  CASE kind WHEN 'hashtag' THEN publish_cnt WHEN 'creator' THEN liked_cnt END AS metric_2
FROM trend_items WHERE kind IN ('hashtag', 'sound', 'creator') AND code = 0
