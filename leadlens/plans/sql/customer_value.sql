-- use: lead_table
WITH asked AS (
  SELECT phone, min(lead_date) AS first_lead_date, max(lead_date) AS last_lead_date,
    arg_min(ad_id, (lead_date, ad_id)) FILTER (WHERE ad_id <> '') AS first_ad_id, count(*) AS leads,
    count(*) FILTER (WHERE is_booking) AS bookings
  FROM lead_table WHERE phone <> '' GROUP BY phone
),
came AS (SELECT phone, count(*) AS visits, sum(revenue) AS revenue FROM all_visits GROUP BY phone),
bought AS (SELECT phone, sum(revenue) AS revenue FROM retail_leads GROUP BY phone)
SELECT phone, first_lead_date, last_lead_date, first_ad_id, coalesce(leads, 0) AS leads, coalesce(bookings, 0) AS bookings,
  coalesce(visits, 0) AS visits, coalesce(came.revenue, 0.0) AS clinic_revenue, coalesce(bought.revenue, 0.0) AS retail_revenue,
  coalesce(came.revenue, 0.0) + coalesce(bought.revenue, 0.0) AS revenue
FROM asked FULL JOIN came USING (phone) LEFT JOIN bought USING (phone)
