-- use: attribution
WITH visit AS (SELECT row_number() OVER () AS id, phone, visit_date, revenue FROM all_visits),
credited AS (
  SELECT DISTINCT v.id, p.ad_id FROM visit v JOIN page_leads p
    ON p.phone = v.phone AND p.ad_id <> '' AND p.lead_date BETWEEN v.visit_date - INTERVAL 90 DAY AND v.visit_date
),
shares AS (
  SELECT coalesce(c.ad_id, 'organic') AS ad_id, v.phone, v.revenue, count(*) OVER (PARTITION BY v.id) AS ads
  FROM visit v LEFT JOIN credited c USING (id)
)
SELECT ad_id, count(*) AS visits, count(DISTINCT phone) AS customers, sum(revenue / ads) AS revenue,
  coalesce(sum(revenue) FILTER (WHERE ads = 1), 0.0) AS sole_revenue
FROM shares GROUP BY ad_id
