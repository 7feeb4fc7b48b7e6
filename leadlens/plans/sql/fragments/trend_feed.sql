feed AS (
  SELECT market, polled_at, trim(title) AS keyword, approx_traffic,
         coalesce(news[1].title, '') AS headline, coalesce(news[1].source, '') AS source, coalesce(news[1].url, '') AS link
  FROM trend_items
  WHERE kind = 'keyword' AND code = 0 AND title IS NOT NULL AND trim(title) <> ''
),
topic_map AS (
  SELECT f.keyword, f.headline, coalesce(r.topic, 'other') AS topic, r.value_class
  FROM (SELECT DISTINCT keyword, headline FROM feed) f
  LEFT JOIN LATERAL (
    SELECT m.topic, m.value_class FROM match_rules m
    WHERE m.rule_set = 'keyword_topic'
      AND contains(strip_accents(replace(lower(f.keyword || ' ' || f.headline), 'đ', 'd')), m.keyword)
    ORDER BY m.priority LIMIT 1
  ) r ON true
),
keyword_rows AS (
  SELECT f.market, date_trunc('minute', f.polled_at) AS polled_at, f.keyword,
    trim(strip_accents(replace(lower(f.keyword), 'đ', 'd'))) AS key,
    CASE WHEN regexp_full_match(upper(regexp_replace(trim(f.approx_traffic), '[+.,]', '', 'g')), '[0-9]+K')
           THEN rtrim(upper(regexp_replace(trim(f.approx_traffic), '[+.,]', '', 'g')), 'K')::BIGINT * 1000
         ELSE TRY_CAST(regexp_replace(trim(f.approx_traffic), '[+.,]', '', 'g') AS BIGINT) END AS traffic,
    t.topic, t.value_class, f.headline, f.link
  FROM feed f JOIN topic_map t ON t.keyword = f.keyword AND t.headline = f.headline
),
keyword_aged AS (
  SELECT *, min(polled_at) OVER (PARTITION BY market, key) AS first_seen,
    greatest(1, (epoch(polled_at) - epoch(min(polled_at) OVER (PARTITION BY market, key)))::BIGINT // 60 * 2 + 60) AS m2
  FROM keyword_rows
)
