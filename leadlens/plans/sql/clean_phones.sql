SELECT raw, phone FROM (
WITH raws AS (
  SELECT DISTINCT raw FROM (
    SELECT unnest([cells[4], cells[5]]) AS raw FROM sheet_rows
    UNION ALL SELECT phone FROM retail_orders
    UNION ALL SELECT phone FROM phone_ads
  ) WHERE raw IS NOT NULL
)
SELECT raw,
  regexp_replace(regexp_replace(regexp_replace(raw, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '\.0$', ''), '[^0-9]', '', 'g') AS d0,
  CASE WHEN length(d0) = 9 AND d0 NOT LIKE '0%' THEN '0' || d0 ELSE d0 END AS d1,
  CASE WHEN length(d1) = 11 AND d1 LIKE '84%' THEN '0' || substr(d1, 3) ELSE d1 END AS phone
FROM raws
)
