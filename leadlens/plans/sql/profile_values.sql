-- use: layout_rows
WITH c AS (
  SELECT (u.pos - 1)::INT AS position, trim(u.cell) AS value
  FROM layout_rows l, LATERAL (SELECT unnest(l.cells) AS cell, generate_subscripts(l.cells, 1) AS pos) u
  WHERE l.layout = 'owner_page' AND u.cell IS NOT NULL
),
n AS (SELECT position, value, count(*)::BIGINT AS count FROM c GROUP BY ALL)
SELECT position, row_number() OVER (PARTITION BY position ORDER BY count DESC, value)::INT AS rank, value, count
FROM n QUALIFY rank <= 15
