hashtag_map AS (
  SELECT h.hashtag, coalesce(r.topic, 'other') AS topic, r.value_class
  FROM (
    SELECT hashtag, regexp_replace(regexp_replace(strip_accents(replace(lower(hashtag), 'đ', 'd')), '\s+', '', 'g'),
             coalesce((SELECT string_agg(regexp_escape(keyword), '|' ORDER BY priority) FROM match_rules WHERE rule_set = 'hashtag_block'), '(?!)'),
             ' ', 'g') AS txt
    FROM (SELECT DISTINCT hashtag_name AS hashtag FROM trend_items WHERE hashtag_name IS NOT NULL)
  ) h
  LEFT JOIN LATERAL (
    SELECT m.topic, m.value_class FROM match_rules m
    WHERE m.rule_set = 'hashtag_topic'
      AND length(regexp_replace(strip_accents(replace(lower(m.keyword), 'đ', 'd')), '\s+', '', 'g')) >= 4
      AND contains(h.txt, regexp_replace(strip_accents(replace(lower(m.keyword), 'đ', 'd')), '\s+', '', 'g'))
    ORDER BY m.priority LIMIT 1
  ) r ON true
),
hashtag_rows AS (
  SELECT market, date_trunc('minute', polled_at) AS polled_at, hashtag_name AS hashtag,
         trim(strip_accents(replace(lower(hashtag_name), 'đ', 'd'))) AS key, rank, rank_diff, video_views, publish_cnt
  FROM trend_items WHERE kind = 'hashtag' AND code = 0 AND hashtag_name IS NOT NULL
),
hashtag_polls AS (
  SELECT market, polled_at, lag(polled_at) OVER (PARTITION BY market ORDER BY polled_at) AS prev_poll
  FROM (SELECT DISTINCT market, date_trunc('minute', polled_at) AS polled_at FROM trend_items WHERE kind = 'hashtag' AND code = 0)
),
hashtag_momentum AS (
  SELECT r.*, p.prev_poll, pr.prev_rank, pr.key IS NOT NULL AS was_there,
    CASE WHEN pr.key IS NULL OR pr.prev_rank IS NULL THEN 'new'
         WHEN r.rank < pr.prev_rank THEN 'rising' WHEN r.rank > pr.prev_rank THEN 'falling' ELSE 'stable' END AS momentum
  FROM hashtag_rows r
  JOIN hashtag_polls p ON p.market = r.market AND p.polled_at = r.polled_at
  LEFT JOIN (SELECT market, polled_at, key, min(rank) AS prev_rank FROM hashtag_rows GROUP BY ALL) pr
    ON pr.market = r.market AND pr.polled_at = p.prev_poll AND pr.key = r.key
)
