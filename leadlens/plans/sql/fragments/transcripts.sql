transcript AS (
  SELECT conversation_id, message_id,
    row_number() OVER (PARTITION BY conversation_id ORDER BY created_at, message_id)::INT AS turn,
    created_at, sender_id = split_part(conversation_id, '_', 1) AS from_page, coalesce(content, '') AS content
  FROM (SELECT DISTINCT * FROM chat_messages)
),
signals AS (
  SELECT t.conversation_id,
    coalesce(bool_or(c.crank <= 2 AND EXISTS (SELECT 1 FROM match_rules m WHERE m.rule_set = 'price_term'
                                             AND contains(lower(c.content), lower(m.keyword)))), false) AS asked_price,
    coalesce(bool_or(regexp_matches(c.content, '0[35789][0-9]{8}')), false) AS left_phone,
    arg_max(t.from_page, t.turn) AS page_last
  FROM transcript t
  LEFT JOIN (SELECT message_id, content, row_number() OVER (PARTITION BY conversation_id ORDER BY turn) AS crank
             FROM transcript WHERE NOT from_page) c ON c.message_id = t.message_id
  GROUP BY t.conversation_id
)
