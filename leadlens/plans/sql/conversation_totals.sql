-- use: conversations
WITH e AS (
  SELECT r.local_date, r.owner, r.type_read, f.has_phone_flag, f.replied, f.prospect, f.booked,
         unnest(CASE WHEN r.ads IS NULL OR len(r.ads) = 0 THEN ['organic']
                     ELSE list_transform(r.ads, lambda a: trim(a.ad_id)) END) AS ad_id
  FROM conv_rows r JOIN conv_flags f ON f.conversation_id = r.conversation_id
)
SELECT local_date AS date, ad_id, owner,
  count(*) FILTER (WHERE type_read <> 'comment')::BIGINT AS chats,
  count(*) FILTER (WHERE type_read = 'comment')::BIGINT AS chat_comments,
  count(*) FILTER (WHERE has_phone_flag)::BIGINT AS phones,
  count(*) FILTER (WHERE replied)::BIGINT AS replies,
  count(*) FILTER (WHERE prospect)::BIGINT AS prospects,
  count(*) FILTER (WHERE booked)::BIGINT AS bookings
FROM e GROUP BY ALL
