-- use: line_facts
-- use: lead_table
WITH allowed AS (SELECT segment_code FROM segments WHERE line = 'clinic'),
a AS (
  SELECT start_date AS date, segment_code, regexp_replace(owner, '^Bs ', 'BS ') AS owner,
         round(sum(spend) * 10000)::HUGEINT AS sp4,
         sum(clicks) AS clicks, sum(impressions) AS impressions, sum(reach) AS reach,
         sum(messages) AS messages, sum(comments) AS comments
  FROM clinic_facts WHERE segment_code IN (SELECT segment_code FROM allowed) GROUP BY ALL
),
l AS (
  SELECT lead_date AS date, segment_code, owner,
         count(DISTINCT nullif(phone, '')) AS phones,
         count(*) FILTER (WHERE is_booking) AS bookings, count(*) FILTER (WHERE is_arrival) AS arrivals,
         count(DISTINCT CASE WHEN phone <> '' AND revenue > 0 THEN phone END) AS customers,
         round(coalesce(sum(revenue), 0) * 10000)::HUGEINT AS rv4
  FROM lead_table WHERE line = 'clinic' AND segment_code IN (SELECT segment_code FROM allowed) GROUP BY ALL
),
j AS (
  SELECT coalesce(a.date, l.date) AS date, coalesce(a.segment_code, l.segment_code) AS segment_code,
         coalesce(a.owner, l.owner) AS owner, coalesce(a.sp4, 0) AS sp4, coalesce(l.rv4, 0) AS rv4,
         coalesce(a.clicks, 0) AS clicks, coalesce(a.impressions, 0) AS impressions, coalesce(a.reach, 0) AS reach,
         coalesce(a.messages, 0) AS messages, coalesce(a.comments, 0) AS comments,
         coalesce(l.phones, 0) AS phones, coalesce(l.bookings, 0) AS bookings,
         coalesce(l.arrivals, 0) AS arrivals, coalesce(l.customers, 0) AS customers
  FROM a FULL OUTER JOIN l ON a.date = l.date AND a.segment_code = l.segment_code AND a.owner = l.owner
)
SELECT j.date, j.segment_code, coalesce(s.segment_name, j.segment_code) AS segment_name, j.owner,
  (j.sp4 / 10000)::DOUBLE AS spend, (j.rv4 / 10000)::DOUBLE AS revenue, j.clicks::BIGINT AS clicks,
  j.impressions::BIGINT AS impressions, j.reach::BIGINT AS reach, j.messages::BIGINT AS messages,
  j.comments::BIGINT AS comments, j.phones::BIGINT AS phones,
  j.bookings::BIGINT AS bookings, j.arrivals::BIGINT AS arrivals, j.customers::BIGINT AS customers,
  CASE WHEN j.messages > 0 THEN ((j.sp4 * 2 + j.messages * 10000) // (2 * j.messages * 10000))::DOUBLE END AS cp_mes,
  CASE WHEN j.sp4 > 0 THEN ((j.rv4 * 100 * 100 * 2 + j.sp4) // (2 * j.sp4))::DOUBLE / 100 END AS roi_percent,
  CASE WHEN j.customers > 0 THEN ((j.rv4 * 2 + j.customers * 10000) // (2 * j.customers * 10000))::DOUBLE END AS arpu
FROM j LEFT JOIN segments s ON s.segment_code = j.segment_code
