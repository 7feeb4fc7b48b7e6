layout_rows AS (
  SELECT r.source_id, r.tab, r.row_no, r.cells, s.layout, s.year, s.segment_code AS tab_segment,
         s.priority, s.page_id AS tab_page_id, s.owner AS tab_owner
  FROM sheet_rows r JOIN sources s ON s.source_id = r.source_id AND s.tab = r.tab
  WHERE r.row_no > 1
)
