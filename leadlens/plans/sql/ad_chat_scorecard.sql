-- use: ad_days
-- use: chat_fanout
WITH per AS (
  SELECT ad_id, count(*) AS chats, count(*) FILTER (WHERE has_phone_flag) AS phones, count(*) FILTER (WHERE booked) AS bookings
  FROM chat_entries WHERE ad_id <> 'organic' GROUP BY ad_id HAVING count(*) >= 1
),
nm AS (SELECT ad_id, max(ad_name) AS ad_name, max(content) AS content FROM ad_days GROUP BY ad_id)
SELECT p.ad_id, n.ad_name, n.content, p.chats::BIGINT AS chats, p.phones::BIGINT AS phones, p.bookings::BIGINT AS bookings,
  ((p.phones * 1000 * 2 + p.chats) // (2 * p.chats))::DOUBLE / 10 AS phone_pct,
  ((p.bookings * 1000 * 2 + p.chats) // (2 * p.chats))::DOUBLE / 10 AS booking_pct
FROM per p LEFT JOIN nm n ON n.ad_id = p.ad_id
