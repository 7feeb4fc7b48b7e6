-- use: lead_table
lead_sums AS (
  SELECT lead_date AS date, segment_code, owner, count(*) AS leads,
         count(DISTINCT nullif(phone, '')) AS phones,
         count(*) FILTER (WHERE is_booking) AS bookings, count(*) FILTER (WHERE is_arrival) AS arrivals,
         count(DISTINCT CASE WHEN phone <> '' AND revenue > 0 THEN phone END) AS customers,
         coalesce(sum(revenue), 0) AS revenue
  FROM lead_table GROUP BY ALL
)
