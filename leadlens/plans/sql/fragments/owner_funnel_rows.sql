-- use: line_facts
-- use: lead_table
of_a AS (
  SELECT start_date AS date, segment_code, owner, round(sum(spend) * 10000)::HUGEINT AS sp4,
         sum(clicks) AS clicks, sum(impressions) AS impressions, sum(messages) AS messages, sum(comments) AS comments
  FROM clinic_facts GROUP BY ALL
),
of_l AS (
  SELECT lead_date AS date, segment_code, owner,
         count(DISTINCT nullif(phone, '')) AS phones,
         count(*) FILTER (WHERE is_booking) AS bookings, count(*) FILTER (WHERE is_arrival) AS arrivals,
         count(DISTINCT CASE WHEN phone <> '' AND revenue > 0 THEN phone END) AS customers,
         coalesce(sum(revenue), 0) AS revenue
  FROM lead_table WHERE line = 'clinic' AND phone <> '' GROUP BY ALL
),
of_j AS (
  SELECT coalesce(a.date, l.date) AS date, coalesce(a.segment_code, l.segment_code) AS segment_code,
         coalesce(a.owner, l.owner) AS owner, coalesce(a.sp4, 0) AS sp4, coalesce(l.revenue, 0) AS revenue,
         coalesce(a.clicks, 0) AS clicks, coalesce(a.impressions, 0) AS impressions,
         coalesce(a.messages, 0) AS messages, coalesce(a.comments, 0) AS comments,
         coalesce(l.phones, 0) AS phones, coalesce(l.bookings, 0) AS bookings,
         coalesce(l.arrivals, 0) AS arrivals, coalesce(l.customers, 0) AS customers
  FROM of_a a FULL OUTER JOIN of_l l ON a.date = l.date AND a.segment_code = l.segment_code AND a.owner = l.owner
),
owner_funnel_rows AS (
SELECT j.date, j.segment_code, coalesce(s.segment_name, j.segment_code) AS segment_name, j.owner,
  (j.sp4 / 10000)::DOUBLE AS spend, j.revenue::DOUBLE AS revenue, j.messages::BIGINT AS messages,
  j.comments::BIGINT AS comments, (j.messages + j.comments)::BIGINT AS engagements, j.phones::BIGINT AS phones,
  j.bookings::BIGINT AS bookings, j.arrivals::BIGINT AS arrivals, j.customers::BIGINT AS customers,
  CASE WHEN j.impressions > 0 THEN ((j.sp4 * 1000 * 2 + j.impressions * 10000) // (2 * j.impressions * 10000))::DOUBLE END AS cpm,
  CASE WHEN j.clicks > 0 THEN ((j.sp4 * 2 + j.clicks * 10000) // (2 * j.clicks * 10000))::DOUBLE END AS cpc,
  CASE WHEN j.impressions > 0 THEN ((j.clicks::HUGEINT * 10000 * 2 + j.impressions) // (2 * j.impressions))::DOUBLE / 10000 END AS ctr,
  CASE WHEN j.messages + j.comments > 0 THEN ((j.sp4 * 2 + (j.messages + j.comments) * 10000) // (2 * (j.messages + j.comments) * 10000))::DOUBLE END AS cp_mes_cmt,
  CASE WHEN j.phones > 0 THEN ((j.sp4 * 2 + j.phones * 10000) // (2 * j.phones * 10000))::DOUBLE END AS cp_lead
FROM of_j j LEFT JOIN segments s ON s.segment_code = j.segment_code
)
