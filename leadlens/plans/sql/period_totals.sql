-- use: owner_funnel_rows
SELECT segment_code, owner, sum(spend)::DOUBLE AS spend, sum(revenue)::DOUBLE AS revenue, sum(phones)::BIGINT AS phones,
  sum(bookings)::BIGINT AS bookings, sum(arrivals)::BIGINT AS arrivals, sum(customers)::BIGINT AS customers,
  CASE WHEN sum(spend) > 0 THEN sum(revenue) / sum(spend) * 100 ELSE 0.0 END AS roi_percent
FROM owner_funnel_rows GROUP BY ALL
