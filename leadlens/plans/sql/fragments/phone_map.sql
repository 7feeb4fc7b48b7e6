phone_map AS (
  SELECT raw,
    CASE WHEN length(d1) = 11 AND d1 LIKE '84%' THEN '0' || substr(d1, 3) ELSE d1 END AS phone
  FROM (
    SELECT raw, CASE WHEN length(d0) = 9 AND d0 NOT LIKE '0%' THEN '0' || d0 ELSE d0 END AS d1
    FROM (
      SELECT raw, regexp_replace(regexp_replace(regexp_replace(raw, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '\.0$', ''), '[^0-9]', '', 'g') AS d0
      FROM phone_raws
    )
  )
)
