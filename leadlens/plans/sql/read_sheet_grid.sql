-- use: layout_rows
WITH hdr AS (
  SELECT source_id, tab, max(len(cells)) AS hw FROM sheet_rows WHERE row_no = 1 GROUP BY ALL
),
sized AS (
  SELECT l.*, CASE l.layout WHEN 'owner_page' THEN 14 WHEN 'retail' THEN 34 WHEN 'visits_shifted' THEN 5
                  WHEN 'centre' THEN CASE WHEN l.year = 2026 THEN 13 ELSE 12 END
                  WHEN 'visits_header' THEN coalesce(h.hw, 0) END AS width
  FROM layout_rows l LEFT JOIN hdr h ON h.source_id = l.source_id AND h.tab = l.tab
)
SELECT source_id, tab, row_no, layout,
       CASE WHEN len(cells) >= width THEN cells
            ELSE list_concat(cells, list_transform(range(width - len(cells)), lambda x: '')) END AS cells
FROM sized
