-- use: lead_parse
WITH raws AS (
  SELECT DISTINCT raw FROM (
    SELECT unnest([c[12], c[13]]) AS raw FROM lr_cells WHERE layout = 'owner_page'
    UNION ALL SELECT CASE WHEN year = 2026 THEN c[13] ELSE c[12] END FROM lr_cells WHERE layout = 'centre'
  )
)
SELECT r.raw, m.folded, m.is_booking, m.is_arrival FROM raws r JOIN status_map m ON m.raw = r.raw
