-- use: cell_maps
WITH r AS (
  SELECT l.source_id, l.tab,
    list_bool_and(list_transform(l.cells, lambda c: trim(coalesce(c, '')) = '')) IS NOT false AS is_empty,
    d.value AS d
  FROM layout_rows l
  LEFT JOIN cell_dates d ON d.raw = coalesce(CASE WHEN l.layout = 'owner_page' THEN l.cells[8] ELSE l.cells[2] END, '')
  WHERE l.layout IN ('owner_page', 'retail', 'centre')
)
SELECT source_id, tab, count(*)::BIGINT AS total,
  count(*) FILTER (WHERE is_empty)::BIGINT AS empty,
  count(*) FILTER (WHERE NOT is_empty AND d IS NULL)::BIGINT AS bad_date,
  count(*) FILTER (WHERE NOT is_empty AND d < DATE '2026-01-01')::BIGINT AS before,
  count(*) FILTER (WHERE NOT is_empty AND d BETWEEN DATE '2026-01-01' AND DATE '2026-03-31')::BIGINT AS within,
  count(*) FILTER (WHERE NOT is_empty AND d > DATE '2026-03-31')::BIGINT AS after
FROM r GROUP BY ALL
