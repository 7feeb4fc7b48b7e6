-- use: ad_facts
-- use: lead_table
WITH a AS (SELECT start_date AS date, sum(spend) AS spend, sum(messages) AS messages FROM facts GROUP BY ALL),
l AS (
  SELECT lead_date AS date, coalesce(sum(revenue), 0) AS revenue, count(*) FILTER (WHERE phone <> '') AS phones,
         count(*) FILTER (WHERE revenue > 0) AS customers
  FROM lead_table GROUP BY ALL
),
j AS (
  SELECT coalesce(a.date, l.date) AS date, coalesce(a.spend, 0) AS spend, coalesce(a.messages, 0) AS messages,
         coalesce(l.revenue, 0) AS revenue, coalesce(l.phones, 0) AS phones, coalesce(l.customers, 0) AS customers
  FROM a FULL OUTER JOIN l ON a.date = l.date
)
SELECT date, spend::DOUBLE AS spend, messages::BIGINT AS messages, revenue::DOUBLE AS revenue,
  phones::BIGINT AS phones, customers::BIGINT AS customers,
  CASE WHEN revenue > 0 THEN spend / revenue END AS spend_per_revenue,
  CASE WHEN messages > 0 THEN phones / messages END AS phone_rate,
  CASE WHEN phones > 0 THEN customers / phones END AS close_rate,
  CASE WHEN customers > 0 THEN revenue / customers END AS revenue_per_customer
FROM j
