-- use: line_facts
-- use: lead_table
clinic_days AS (
  SELECT start_date AS date, ad_id, owner,
    coalesce(arg_max(ad_name, (end_date, ad_name)) FILTER (WHERE ad_name <> ''), '') AS ad_name,
    max(campaign_name) AS campaign_name, max(segment_code) AS segment_code, bool_or(is_active) AS is_active,
    round(sum(spend) * 10000)::HUGEINT AS sp4, sum(impressions) AS impressions, sum(clicks) AS clicks,
    sum(messages) AS messages, sum(comments) AS comments
  FROM clinic_facts GROUP BY ALL
),
clinic_leads AS (SELECT * FROM lead_table WHERE line = 'clinic' AND phone <> ''),
ad_lead_totals AS (
  SELECT lead_date AS date, ad_id, max(segment_code) AS segment_code, max(owner) AS owner,
         count(DISTINCT phone) AS phones, count(*) FILTER (WHERE is_booking) AS bookings,
         count(*) FILTER (WHERE is_arrival) AS arrivals,
         count(DISTINCT CASE WHEN revenue > 0 THEN phone END) AS customers,
         round(coalesce(sum(revenue), 0) * 10000)::HUGEINT AS rv4
  FROM clinic_leads WHERE ad_id <> '' GROUP BY lead_date, ad_id
),
organic_totals AS (
  SELECT lead_date AS date, segment_code, owner, count(*) AS leads,
         count(DISTINCT phone) AS phones, count(*) FILTER (WHERE is_booking) AS bookings,
         count(*) FILTER (WHERE is_arrival) AS arrivals,
         count(DISTINCT CASE WHEN revenue > 0 THEN phone END) AS customers,
         round(coalesce(sum(revenue), 0) * 10000)::HUGEINT AS rv4
  FROM clinic_leads WHERE ad_id = '' GROUP BY ALL
),
ad_report AS (
  SELECT coalesce(a.date, l.date) AS date, coalesce(a.ad_id, l.ad_id) AS ad_id,
    CASE WHEN a.ad_id IS NOT NULL THEN a.ad_name ELSE 'Ad ID: ' || l.ad_id END AS ad_name,
    CASE WHEN a.ad_id IS NOT NULL THEN a.campaign_name ELSE 'Unmapped Campaign' END AS campaign_name,
    CASE WHEN a.ad_id IS NOT NULL THEN a.segment_code ELSE l.segment_code END AS segment_code,
    CASE WHEN a.ad_id IS NOT NULL THEN a.owner ELSE l.owner END AS owner,
    CASE WHEN a.ad_id IS NULL THEN 'UNKNOWN' WHEN a.is_active THEN 'running' ELSE 'off' END AS run_state,
    coalesce(a.sp4, 0) AS sp4, coalesce(a.impressions, 0) AS impressions, coalesce(a.clicks, 0) AS clicks,
    coalesce(a.messages, 0) AS messages, coalesce(a.comments, 0) AS comments,
    coalesce(l.phones, 0) AS phones, coalesce(l.bookings, 0) AS bookings, coalesce(l.arrivals, 0) AS arrivals,
    coalesce(l.customers, 0) AS customers, coalesce(l.rv4, 0) AS rv4
  FROM clinic_days a FULL OUTER JOIN ad_lead_totals l ON a.date = l.date AND a.ad_id = l.ad_id
  UNION ALL
  SELECT date, 'organic', 'Organic', 'Organic', segment_code, owner, 'UNKNOWN', 0, 0, 0, 0, 0,
         phones, bookings, arrivals, customers, rv4
  FROM organic_totals
)
