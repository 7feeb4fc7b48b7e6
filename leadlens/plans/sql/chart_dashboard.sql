-- use: hashtags
WITH seen AS (
  SELECT m.market, m.polled_at, m.key AS name, m.rank, m.video_views, m.momentum, h.topic,
    greatest(1, ((epoch(m.polled_at) - epoch(min(m.polled_at) OVER (PARTITION BY m.market, m.key)))::BIGINT // 60 * 2 + 1440) // 2880 + 1)::BIGINT AS age_days
  FROM hashtag_momentum m JOIN hashtag_map h ON h.hashtag = m.hashtag
),
sounds AS (SELECT market, polled_at, title AS name, author, rank FROM trend_items WHERE kind = 'sound' AND code = 0),
last_day AS (
  SELECT market, max((polled_at + INTERVAL 7 HOUR)::DATE) AS day
  FROM (SELECT market, polled_at FROM seen UNION ALL SELECT market, polled_at FROM sounds) GROUP BY market
),
entries AS (
  SELECT market, 'topic' AS panel, name, NULL AS topic, NULL AS author, max(rank) AS rank, max(video_views) AS video_views,
    max(age_days) AS age_days, -max(age_days) AS place
  FROM seen WHERE topic = (SELECT arg_min(topic, priority) FROM match_rules WHERE rule_set = 'hashtag_topic') GROUP BY market, name
  UNION ALL
  SELECT s.market, 'rising', name, topic, NULL, rank, video_views, NULL, rank
  FROM seen s JOIN last_day d ON d.market = s.market AND d.day = (s.polled_at + INTERVAL 7 HOUR)::DATE WHERE momentum = 'rising'
  UNION ALL
  SELECT market, 'long', name, topic, NULL, NULL, NULL, max(age_days), -max(age_days)
  FROM seen WHERE age_days >= 14 GROUP BY market, name, topic
  UNION ALL
  SELECT s.market, 'sounds', name, NULL, author, rank, NULL, NULL, rank
  FROM sounds s JOIN last_day d ON d.market = s.market AND d.day = (s.polled_at + INTERVAL 7 HOUR)::DATE
)
SELECT market, panel, row_number() OVER (PARTITION BY market, panel ORDER BY place NULLS LAST, video_views DESC NULLS LAST,
    name NULLS LAST, topic NULLS LAST, author NULLS LAST)::INT AS position, name, topic, author, rank, video_views, age_days
FROM entries
QUALIFY position <= CASE panel WHEN 'sounds' THEN 10 ELSE 15 END
