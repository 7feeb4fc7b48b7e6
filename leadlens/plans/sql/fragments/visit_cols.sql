-- use: layout_rows
visit_hdr AS (
  SELECT h.source_id, h.tab, u.pos - 1 AS pos, lower(u.cell) AS cell
  FROM sheet_rows h JOIN sources s ON s.source_id = h.source_id AND s.tab = h.tab AND s.layout = 'visits_header',
       LATERAL (SELECT unnest(h.cells) AS cell, generate_subscripts(h.cells, 1) AS pos) u
  WHERE h.row_no = 1
),
visit_cols AS (
  SELECT s.source_id, s.tab,
    coalesce(max(v.pos) FILTER (WHERE contains(v.cell, 'so_dien_thoai') OR contains(v.cell, 'so dien thoai') OR contains(v.cell, 'sdt')), 0) AS phone_col,
    coalesce(max(v.pos) FILTER (WHERE (contains(v.cell, 'thanh_tien') OR contains(v.cell, 'thanh tien') OR contains(v.cell, 'doanh thu'))
                                 AND NOT (contains(v.cell, 'so_dien_thoai') OR contains(v.cell, 'so dien thoai') OR contains(v.cell, 'sdt'))), 6) AS revenue_col
  FROM sources s LEFT JOIN visit_hdr v ON v.source_id = s.source_id AND v.tab = s.tab
  WHERE s.layout = 'visits_header'
  GROUP BY ALL
),
visit_first AS (
  SELECT * FROM (
    SELECT l.*, trim(CASE WHEN l.layout = 'visits_shifted' THEN l.cells[2] ELSE l.cells[1] END) AS visit_code,
           row_number() OVER (PARTITION BY l.source_id, l.tab, trim(CASE WHEN l.layout = 'visits_shifted' THEN l.cells[2] ELSE l.cells[1] END) ORDER BY l.row_no) AS rn
    FROM layout_rows l WHERE l.layout IN ('visits_header', 'visits_shifted')
  ) WHERE rn = 1 AND visit_code IS NOT NULL AND visit_code <> ''
)
