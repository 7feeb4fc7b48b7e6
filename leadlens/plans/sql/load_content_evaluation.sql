-- use: ad_days
-- use: chat_fanout
WITH j AS (
  SELECT coalesce(a.date, c.date) AS date, coalesce(a.ad_id, c.ad_id) AS ad_id, coalesce(a.owner, c.owner) AS owner,
    a.date IS NOT NULL AS has_ad, c.date IS NOT NULL AS has_chat, a.segment_name AS a_seg, a.ad_name AS a_name,
    coalesce(a.spend, 0) AS spend, coalesce(a.impressions, 0) AS impressions, coalesce(a.clicks, 0) AS clicks,
    coalesce(a.messages, 0) AS messages, coalesce(a.comments, 0) AS comments, coalesce(a.thruplay, 0) AS thruplay,
    coalesce(a.video_views, 0) AS video_views,
    CASE WHEN c.date IS NOT NULL THEN c.chats ELSE coalesce(a.messages, 0) END AS chats,
    CASE WHEN c.date IS NOT NULL THEN c.chat_comments ELSE coalesce(a.comments, 0) END AS chat_comments,
    coalesce(c.phones, 0) AS phones, coalesce(c.replies, 0) AS replies, coalesce(c.prospects, 0) AS prospects,
    coalesce(c.bookings, 0) AS bookings
  FROM ad_days a FULL OUTER JOIN chat_totals c ON a.date = c.date AND a.ad_id = c.ad_id AND a.owner = c.owner
),
k AS (
  SELECT j.*,
    coalesce(CASE WHEN has_ad THEN a_seg END,
             (SELECT s.segment_name FROM sources p JOIN segments s ON s.segment_code = p.segment_code
              WHERE p.kind = 'page' AND p.owner = j.owner ORDER BY p.priority LIMIT 1),
             (SELECT min(segment_name) FROM segments d WHERE d.default_owner = j.owner)) AS segment_name,
    coalesce(nullif(a_name, ''), CASE WHEN ad_id = 'organic' THEN 'Organic' END, 'Unknown_Ad_' || ad_id) AS ad_name,
    chats + chat_comments AS leads
  FROM j
)
SELECT date, ad_id, owner, segment_name, ad_name,
  CASE WHEN ad_name = 'Organic' THEN 'Organic' WHEN contains(ad_name, '_') THEN string_split(ad_name, '_')[1]
       WHEN contains(lower(ad_name), 'feedback') THEN 'Feedback' ELSE 'Unknown' END AS angle,
  CASE WHEN ad_name = 'Organic' THEN 'Organic' WHEN contains(ad_name, '_') THEN string_split(ad_name, '_')[2]
       ELSE ad_name END AS post_name,
  CASE WHEN contains(lower(ad_name), 'video') THEN 'Video' ELSE 'Image' END AS ad_format,
  spend::DOUBLE AS spend, impressions::BIGINT AS impressions, clicks::BIGINT AS clicks, messages::BIGINT AS messages,
  comments::BIGINT AS comments, thruplay::BIGINT AS thruplay, video_views::BIGINT AS video_views,
  chats::BIGINT AS chats, chat_comments::BIGINT AS chat_comments, leads::BIGINT AS leads, phones::BIGINT AS phones,
  replies::BIGINT AS replies, prospects::BIGINT AS prospects, bookings::BIGINT AS bookings,
  CASE WHEN impressions > 0 THEN clicks / impressions ELSE 0.0 END AS ctr,
  CASE WHEN video_views > 0 THEN thruplay / video_views ELSE 0.0 END AS thruplay_rate,
  CASE WHEN leads > 0 THEN phones / leads ELSE 0.0 END AS phone_rate,
  CASE WHEN leads > 0 THEN bookings / leads ELSE 0.0 END AS booking_rate,
  CASE WHEN leads > 0 THEN spend / leads ELSE 0.0 END AS cost_per_lead,
  CASE WHEN bookings > 0 THEN spend / bookings ELSE 0.0 END AS cost_per_booking
FROM k
