order_index AS (
  SELECT digits, max(ad) AS ad_id, max(seg) AS segment_code FROM (
    SELECT raw, regexp_replace(coalesce(raw, ''), '[^0-9]', '', 'g') AS digits, ad, seg FROM (
      SELECT phone AS raw, max(nullif(ad_id, '')) AS ad, max(nullif(segment_code, '')) AS seg
      FROM phone_ads GROUP BY phone
    )
  ) WHERE digits <> '' GROUP BY digits
),
orders_typed AS (
  SELECT *, regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS digits,
    TRY_CAST(trim(regexp_replace(regexp_replace(trim(amount_text), '[.,]', '', 'g'), ' ?đ$', '')) AS DOUBLE) AS amount
  FROM retail_orders
),
attributed_orders AS (
  SELECT o.order_date, o.digits AS phone_digits, x.ad_id,
    coalesce(x.segment_code, (SELECT min(m.segment_code) FROM match_rules m WHERE m.rule_set = 'channel_segment' AND m.keyword = o.channel
                               AND m.priority = (SELECT min(m2.priority) FROM match_rules m2 WHERE m2.rule_set = 'channel_segment' AND m2.keyword = o.channel)), 'OTHER') AS segment_code,
    o.contact_result, o.amount,
    coalesce(lower(o.contact_result) = 'đặt đơn', false) OR coalesce(o.amount > 0, false) AS is_buyer
  FROM orders_typed o JOIN order_index x ON x.digits = o.digits
  WHERE o.order_date IS NOT NULL AND o.digits <> ''
)
