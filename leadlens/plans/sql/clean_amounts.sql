-- use: visits
WITH raws AS (
  SELECT DISTINCT dialect, raw FROM (
    SELECT 'retail' AS dialect, cells[23] AS raw FROM layout_rows WHERE layout = 'retail'
    UNION ALL SELECT 'visit', l.cells[k.revenue_col + 1] FROM layout_rows l JOIN visit_cols k ON k.source_id = l.source_id AND k.tab = l.tab
    UNION ALL SELECT 'visit', unnest([cells[4], cells[5]]) FROM layout_rows WHERE layout = 'visits_shifted'
    UNION ALL SELECT 'order', amount_text FROM retail_orders
  ) WHERE raw IS NOT NULL
)
SELECT dialect, raw,
  CASE dialect
    WHEN 'retail' THEN CASE WHEN regexp_full_match(replace(trim(raw), '.', ''), '[0-9]+') THEN replace(trim(raw), '.', '')::DOUBLE ELSE 0.0 END
    WHEN 'visit' THEN CASE WHEN length(regexp_replace(trim(raw), '[.,]', '', 'g')) >= 9 AND regexp_replace(trim(raw), '[.,]', '', 'g') LIKE '0%' THEN 0.0
                           WHEN regexp_full_match(regexp_replace(trim(raw), '[.,]', '', 'g'), '[0-9]+') THEN regexp_replace(trim(raw), '[.,]', '', 'g')::DOUBLE ELSE 0.0 END
    ELSE TRY_CAST(trim(regexp_replace(regexp_replace(trim(raw), '[.,]', '', 'g'), ' ?đ$', '')) AS DOUBLE)
  END AS amount
FROM raws
