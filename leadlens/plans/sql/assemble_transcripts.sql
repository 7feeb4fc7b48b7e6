-- use: transcripts
SELECT conversation_id, count(*)::BIGINT AS n_messages, min(created_at) AS first_at, max(created_at) AS last_at,
  list({'turn': turn, 'sender': CASE WHEN from_page THEN 'page' ELSE 'customer' END, 'content': content} ORDER BY turn) AS messages
FROM transcript GROUP BY conversation_id
