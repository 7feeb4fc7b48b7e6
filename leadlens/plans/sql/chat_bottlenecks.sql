-- use: transcripts
WITH marked AS (
  SELECT *, from_page IS DISTINCT FROM lag(from_page) OVER (PARTITION BY conversation_id ORDER BY turn) AS starts FROM transcript
),
runs AS (
  SELECT conversation_id, run, from_page, count(*) AS n, min(created_at) AS first_at
  FROM (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY conversation_id ORDER BY turn) AS run FROM marked)
  GROUP BY ALL
),
timed AS (
  SELECT *, (epoch_us(lead(first_at) OVER (PARTITION BY conversation_id ORDER BY run)) - epoch_us(first_at)) / 1e6 AS wait FROM runs
)
SELECT split_part(conversation_id, '_', 1) AS page_id, count(DISTINCT conversation_id) AS conversations,
  count(*) FILTER (WHERE NOT from_page) AS waits, count(*) FILTER (WHERE NOT from_page AND wait IS NULL) AS unanswered,
  median(wait) FILTER (WHERE NOT from_page) AS median_wait, max(wait) FILTER (WHERE NOT from_page) AS longest_wait,
  count(*) FILTER (WHERE from_page AND n >= 4) AS bursts,
  count(DISTINCT conversation_id) FILTER (WHERE from_page AND n >= 4) AS burst_chats
FROM timed GROUP BY ALL
