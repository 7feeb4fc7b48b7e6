-- use: orders
SELECT ad_id, order_date AS date, segment_code, count(DISTINCT phone_digits)::BIGINT AS phones,
       count(DISTINCT CASE WHEN is_buyer THEN phone_digits END)::BIGINT AS buyers,
       coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM attributed_orders GROUP BY ALL
