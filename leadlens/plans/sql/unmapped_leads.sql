-- use: post_report
SELECT lead_date AS date, owner, segment_code, count(*)::BIGINT AS leads, count(DISTINCT phone)::BIGINT AS phones,
  count(*) FILTER (WHERE is_booking)::BIGINT AS bookings, count(*) FILTER (WHERE is_arrival)::BIGINT AS arrivals,
  count(DISTINCT CASE WHEN revenue > 0 THEN phone END)::BIGINT AS customers, coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM clinic_leads c
WHERE NOT EXISTS (SELECT 1 FROM post_ad p WHERE p.post_ad_id = c.ad_id AND c.lead_date BETWEEN p.start_date AND p.end_date)
GROUP BY ALL
