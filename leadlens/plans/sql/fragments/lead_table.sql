-- use: attribution
lead_table AS (
  SELECT s.source_id, s.tab, s.row_no, s.lead_date, s.phone,
    CASE WHEN s.ad_id <> '' THEN s.ad_id ELSE coalesce(t.ad_id, '') END AS ad_id,
    coalesce(t.subscriber_id, s.subscriber_id, '') AS subscriber_id,
    t.source_id AS touch_source,
    o.page_id, o.owner, o.segment_code, coalesce(g.segment_name, o.segment_code) AS segment_name, o.line,
    s.booking_status, s.arrival_status, s.is_booking, s.is_arrival, s.revenue
  FROM stacked s
  JOIN owners o ON o.source_id = s.source_id AND o.tab = s.tab AND o.row_no = s.row_no
  LEFT JOIN last_touch t ON t.phone = s.phone AND s.phone <> ''
  LEFT JOIN segments g ON g.segment_code = o.segment_code
)
