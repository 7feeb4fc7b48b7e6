-- use: transcripts
WITH replies AS (
  SELECT t.conversation_id, trim(regexp_replace(lower(t.content), '[\s\x{00A0}]+', ' ', 'g')) AS text,
    (SELECT arg_min(c.content, c.turn) FROM transcript c WHERE c.conversation_id = t.conversation_id AND c.turn > t.turn AND NOT c.from_page) AS answer
  FROM transcript t WHERE t.from_page
)
SELECT split_part(conversation_id, '_', 1) AS page_id, text, count(*) AS sent, count(DISTINCT conversation_id) AS chats,
  count(*) FILTER (WHERE answer IS NULL) AS silent, count(*) FILTER (WHERE regexp_matches(answer, '0[35789][0-9]{8}')) AS phones,
  silent / sent AS silent_rate, phones / sent AS phone_rate
FROM replies WHERE text <> '' GROUP BY ALL
