-- use: layout_rows
WITH raws AS (
  SELECT DISTINCT 'ad' AS side, ad_id AS raw FROM ad_insights WHERE ad_id IS NOT NULL
  UNION
  SELECT DISTINCT 'sheet', c FROM (
    SELECT unnest([cells[7], cells[14]]) AS c FROM layout_rows WHERE layout = 'owner_page'
  ) WHERE c IS NOT NULL
)
SELECT side, raw,
  CASE WHEN regexp_matches(ltrim(trim(raw), ''''), '[0-9]{6,}') THEN regexp_extract(ltrim(trim(raw), ''''), '[0-9]{6,}')
       WHEN side = 'ad' THEN ltrim(trim(raw), '''') ELSE '' END AS ad_id
FROM raws
