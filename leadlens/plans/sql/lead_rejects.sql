-- use: lead_parse
SELECT r.source_id, r.tab, r.row_no, r.layout,
  CASE WHEN NOT coalesce(list_bool_or(list_transform(r.cells, lambda c: regexp_matches(coalesce(c, ''), '[^\s\pZ]'))), false) THEN 'empty'
       WHEN r.layout = 'owner_page' OR x.value IS NULL THEN 'no_date' ELSE 'no_phone' END AS reason,
  r.cells
FROM layout_rows r
LEFT JOIN cell_dates x ON x.raw = r.cells[2]
WHERE r.layout IN ('owner_page', 'retail', 'centre')
  AND (r.source_id, r.tab, r.row_no) NOT IN (
    SELECT (source_id, tab, row_no) FROM page_leads UNION ALL SELECT (source_id, tab, row_no) FROM retail_leads
    UNION ALL SELECT (source_id, tab, row_no) FROM centre_leads)
