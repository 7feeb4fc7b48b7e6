-- use: lead_parse
-- use: visits
touches AS (
  SELECT p.phone, p.ad_id, p.subscriber_id, p.source_id, p.priority, p.row_no,
    coalesce(x7.value, x9.value,
             CASE WHEN regexp_full_match(p.m8, '[0-9]{1,2}') AND regexp_full_match(p.t9, '[0-9]{1,2}')
                  THEN TRY(make_date(2026, p.m8::INT, p.t9::INT)) END) AS touch_date
  FROM page_raw p
  LEFT JOIN cell_dates x7 ON x7.raw = p.d7
  LEFT JOIN cell_dates x9 ON x9.raw = p.d9
  WHERE p.phone <> '' AND p.ad_id <> ''
),
last_touch AS (
  SELECT phone, arg_max(ad_id, (priority, row_no)) AS ad_id, arg_max(subscriber_id, (priority, row_no)) AS subscriber_id,
         arg_max(source_id, (priority, row_no)) AS source_id
  FROM touches GROUP BY phone
),
rc_leads AS (
  SELECT source_id, tab, row_no, phone, lead_date, channel FROM retail_leads
  UNION ALL SELECT source_id, tab, row_no, phone, lead_date, channel FROM centre_leads
),
rc_span AS (SELECT min(lead_date) AS lo, max(lead_date) AS hi FROM rc_leads),
window_touch AS (
  SELECT phone, arg_max(ad_id, (priority, row_no)) AS ad_id, arg_max(subscriber_id, (priority, row_no)) AS subscriber_id,
         arg_max(source_id, (priority, row_no)) AS source_id
  FROM touches, rc_span WHERE touch_date BETWEEN lo - INTERVAL 90 DAY AND hi GROUP BY phone
),
attributed AS (
  SELECT l.source_id, l.tab, l.row_no, l.phone, w.ad_id, w.subscriber_id, w.source_id AS touch_source
  FROM rc_leads l LEFT JOIN window_touch w ON w.phone = l.phone AND l.phone <> ''
),
all_visits AS (
  SELECT phone, visit_date, revenue FROM visits_header UNION ALL SELECT phone, visit_date, revenue FROM visits_shifted
),
matched AS (
  SELECT c.source_id, c.tab, c.row_no, count(v.phone) > 0 AS is_arrival, count(v.phone)::BIGINT AS n_visits,
         coalesce(sum(v.revenue), 0.0)::DOUBLE AS revenue
  FROM centre_leads c LEFT JOIN all_visits v
    ON v.phone = c.phone AND v.visit_date BETWEEN c.lead_date AND c.lead_date + INTERVAL 30 DAY
  GROUP BY ALL
),
channel_alias AS (
  SELECT ch.channel, r.owner, r.segment_code FROM (
    SELECT ch.channel, min(m.priority) AS pr
    FROM (SELECT DISTINCT channel FROM (
            SELECT trim(c[7]) AS channel FROM lr_cells WHERE layout = 'centre'
            UNION ALL SELECT trim(c[8]) FROM lr_cells WHERE layout = 'retail') WHERE channel <> '') ch
    LEFT JOIN match_rules m ON m.rule_set = 'owner_alias'
      AND contains(strip_accents(replace(lower(ch.channel), 'đ', 'd')), m.keyword)
    GROUP BY ALL
  ) ch LEFT JOIN (SELECT DISTINCT rule_set, priority, owner, segment_code FROM match_rules WHERE rule_set = 'owner_alias') r ON r.priority = ch.pr
),
owner_page AS (
  SELECT owner, arg_min(page_id, priority) AS page_id FROM sources WHERE kind = 'page' GROUP BY owner
),
src_first AS (
  SELECT source_id, arg_min(page_id, priority) AS page_id, arg_min(owner, priority) AS owner,
         arg_min(segment_code, priority) AS segment_code
  FROM sources GROUP BY source_id
),
stacked AS (
  SELECT 'owner_page' AS layout, source_id, tab, row_no, lead_date, phone, ad_id, subscriber_id, revenue,
         booking_status, arrival_status, is_booking, is_arrival, NULL AS channel, NULL AS lead_segment FROM page_leads
  UNION ALL
  SELECT 'retail', source_id, tab, row_no, lead_date, phone, ad_id, NULL, revenue, '', '', is_booking, is_arrival,
         channel, segment_code FROM retail_leads
  UNION ALL
  SELECT 'centre', c.source_id, c.tab, c.row_no, c.lead_date, c.phone, '', NULL, m.revenue, c.booking_status, '',
         c.is_booking, m.is_arrival, c.channel, c.segment_code
  FROM centre_leads c JOIN matched m ON m.source_id = c.source_id AND m.tab = c.tab AND m.row_no = c.row_no
),
owners AS (
  SELECT s.source_id, s.tab, s.row_no,
    CASE WHEN s.layout <> 'centre' THEN 'tab'
         WHEN a.touch_source IS NOT NULL AND tf.source_id IS NOT NULL THEN 'touch'
         WHEN ca.owner IS NOT NULL THEN 'alias' ELSE 'tab' END AS owner_from,
    CASE owner_from WHEN 'touch' THEN tf.page_id WHEN 'alias' THEN op.page_id ELSE tb.page_id END AS page_id,
    CASE owner_from WHEN 'touch' THEN tf.owner WHEN 'alias' THEN ca.owner ELSE tb.owner END AS owner,
    CASE owner_from WHEN 'touch' THEN tf.segment_code WHEN 'alias' THEN ca.segment_code ELSE coalesce(s.lead_segment, tb.segment_code) END AS segment_code,
    tb.line
  FROM stacked s
  JOIN sources tb ON tb.source_id = s.source_id AND tb.tab = s.tab
  LEFT JOIN attributed a ON a.source_id = s.source_id AND a.tab = s.tab AND a.row_no = s.row_no
  LEFT JOIN src_first tf ON tf.source_id = a.touch_source
  LEFT JOIN channel_alias ca ON ca.channel = s.channel
  LEFT JOIN owner_page op ON op.owner = ca.owner
)
