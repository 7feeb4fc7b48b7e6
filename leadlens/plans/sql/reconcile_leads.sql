-- use: attribution
-- use: lead_table
WITH pick AS (
  SELECT owner, max(strftime(lead_date, '%Y-%m')) AS month FROM lead_table WHERE owner IS NOT NULL
  GROUP BY owner ORDER BY count(*) DESC, owner LIMIT 1
),
per_phone AS (SELECT phone, sum(revenue) AS rev FROM all_visits WHERE phone <> '' GROUP BY phone),
raw AS (
  SELECT count(*) AS raw_leads, count(*) FILTER (WHERE p.is_booking) AS raw_bookings, coalesce(sum(v.rev), 0) AS raw_revenue
  FROM page_leads p, pick LEFT JOIN per_phone v ON v.phone = p.phone
  WHERE p.tab_owner = pick.owner AND strftime(p.lead_date, '%Y-%m') = pick.month
),
loaded AS (
  SELECT count(*) AS loaded_leads, count(*) FILTER (WHERE l.is_booking) AS loaded_bookings, coalesce(sum(l.revenue), 0) AS loaded_revenue
  FROM lead_table l, pick WHERE l.owner = pick.owner AND strftime(l.lead_date, '%Y-%m') = pick.month
)
SELECT pick.owner, pick.month, raw.raw_leads::BIGINT AS raw_leads, raw.raw_bookings::BIGINT AS raw_bookings,
  raw.raw_revenue::DOUBLE AS raw_revenue, loaded.loaded_leads::BIGINT AS loaded_leads,
  loaded.loaded_bookings::BIGINT AS loaded_bookings, loaded.loaded_revenue::DOUBLE AS loaded_revenue
FROM pick, raw, loaded
