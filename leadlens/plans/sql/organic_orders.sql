-- use: orders
SELECT order_date, count(DISTINCT digits)::BIGINT AS phones, count(DISTINCT digits)::BIGINT AS buyers,
       count(*)::BIGINT AS orders, sum(amount)::DOUBLE AS revenue
FROM orders_typed o
WHERE order_date IS NOT NULL AND digits <> '' AND amount > 0
  AND NOT EXISTS (SELECT 1 FROM phone_ads p WHERE p.ad_id <> '' AND regexp_replace(coalesce(p.phone, ''), '[^0-9]', '', 'g') = o.digits)
GROUP BY order_date
