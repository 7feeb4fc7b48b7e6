-- use: post_report
SELECT p.start_date, p.end_date, p.segment_code, p.owner, p.post_id, p.post_link,
  coalesce(sum(l.phones), 0)::BIGINT AS phones, coalesce(sum(l.bookings), 0)::BIGINT AS bookings,
  coalesce(sum(l.arrivals), 0)::BIGINT AS arrivals, coalesce(sum(l.customers), 0)::BIGINT AS customers,
  (coalesce(sum(l.rv4), 0) / 10000)::DOUBLE AS revenue
FROM post_ad p LEFT JOIN ad_lead_totals l ON l.ad_id = p.post_ad_id AND l.date BETWEEN p.start_date AND p.end_date
GROUP BY ALL
