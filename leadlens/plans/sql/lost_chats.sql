-- use: lead_table
-- use: conversations
-- use: transcripts
WITH said AS (
  SELECT *, regexp_extract_all(content, '0[35789][0-9]{8}') AS mobiles FROM transcript WHERE NOT from_page
),
won AS (
  SELECT phone FROM all_visits UNION SELECT phone FROM lead_table WHERE is_booking
),
chat AS (
  SELECT conversation_id, bool_or(EXISTS (SELECT 1 FROM match_rules m WHERE m.rule_set = 'price_term' AND contains(lower(s.content), lower(m.keyword)))) AS asked_price,
    arg_max(s.mobiles[-1], turn) FILTER (WHERE len(s.mobiles) > 0) AS phone, max(created_at) AS last_customer_at,
    bool_or(EXISTS (SELECT 1 FROM won w WHERE list_contains(s.mobiles, w.phone))) AS won
  FROM said s GROUP BY conversation_id
)
SELECT r.conversation_id, r.page_id, r.owner, c.phone, c.asked_price, c.last_customer_at,
  (SELECT NOT arg_max(t.from_page, t.turn) FROM transcript t WHERE t.conversation_id = r.conversation_id) AS waiting
FROM conv_rows r JOIN conv_flags f USING (conversation_id) JOIN chat c USING (conversation_id)
WHERE NOT f.booked AND NOT c.won AND (c.asked_price OR c.phone IS NOT NULL)
