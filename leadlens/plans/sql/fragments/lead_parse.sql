-- use: layout_rows
-- use: cell_maps
lr_cells AS (
  SELECT l.*, list_transform(range(40), lambda i: coalesce(l.cells[i + 1], '')) AS c
  FROM layout_rows l
),
page_raw AS (
  SELECT source_id, tab, row_no, tab_page_id, tab_owner, tab_segment, priority,
    c[1] AS subscriber_id,
    coalesce(nullif(trim(c[5]), ''), nullif(trim(c[4]), ''), nullif(trim(c[11]), ''), '') AS phone_raw,
    regexp_replace(regexp_replace(regexp_replace(phone_raw, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '\.0$', ''), '[^0-9]', '', 'g') AS p0,
    CASE WHEN length(p0) = 9 AND p0 NOT LIKE '0%' THEN '0' || p0 ELSE p0 END AS p1,
    CASE WHEN length(p1) = 11 AND p1 LIKE '84%' THEN '0' || substr(p1, 3) ELSE p1 END AS phone,
    ltrim(trim(coalesce(nullif(trim(c[7]), ''), nullif(trim(c[14]), ''), '')), '''') AS a0,
    CASE WHEN regexp_matches(a0, '[0-9]{6,}') THEN regexp_extract(a0, '[0-9]{6,}') ELSE '' END AS ad_id,
    c[8] AS d7, c[10] AS d9, trim(c[9]) AS m8, trim(c[10]) AS t9,
    trim(c[12]) AS booking_status, trim(c[13]) AS arrival_status
  FROM lr_cells WHERE layout = 'owner_page'
),
page_leads AS (
  SELECT p.source_id, p.tab, p.row_no, p.subscriber_id, p.phone, p.ad_id,
    coalesce(x7.value, x9.value,
             CASE WHEN regexp_full_match(p.m8, '[0-9]{1,2}') AND regexp_full_match(p.t9, '[0-9]{1,2}')
                  THEN TRY(make_date(2026, p.m8::INT, p.t9::INT)) END) AS lead_date,
    p.booking_status, p.arrival_status, sb.is_booking, sa.is_arrival, 0.0::DOUBLE AS revenue,
    p.tab_page_id, p.tab_owner, p.tab_segment, p.priority
  FROM page_raw p
  LEFT JOIN cell_dates x7 ON x7.raw = p.d7
  LEFT JOIN cell_dates x9 ON x9.raw = p.d9
  LEFT JOIN status_map sb ON sb.raw = p.booking_status
  LEFT JOIN status_map sa ON sa.raw = p.arrival_status
  WHERE coalesce(x7.value, x9.value,
             CASE WHEN regexp_full_match(p.m8, '[0-9]{1,2}') AND regexp_full_match(p.t9, '[0-9]{1,2}')
                  THEN TRY(make_date(2026, p.m8::INT, p.t9::INT)) END) IS NOT NULL
),
retail_leads AS (
  SELECT r.source_id, r.tab, r.row_no, x.value AS lead_date, r.phone, r.channel,
         CASE WHEN trim(r.c[20]) NOT IN ('', '0') THEN 'VT' ELSE 'BA' END AS segment_code,
         CASE WHEN regexp_full_match(replace(trim(r.c[23]), '.', ''), '[0-9]+') THEN replace(trim(r.c[23]), '.', '')::DOUBLE ELSE 0.0 END AS revenue,
         '' AS ad_id, false AS is_booking, false AS is_arrival
  FROM (
    SELECT *, trim(c[8]) AS channel,
      regexp_replace(regexp_replace(regexp_replace(c[4], '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '\.0$', ''), '[^0-9]', '', 'g') AS p0,
      CASE WHEN length(p0) = 9 AND p0 NOT LIKE '0%' THEN '0' || p0 ELSE p0 END AS p1,
      CASE WHEN length(p1) = 11 AND p1 LIKE '84%' THEN '0' || substr(p1, 3) ELSE p1 END AS phone
    FROM lr_cells WHERE layout = 'retail'
  ) r JOIN cell_dates x ON x.raw = r.c[2]
  WHERE x.value IS NOT NULL AND r.phone <> ''
),
centre_leads AS (
  SELECT r.source_id, r.tab, r.row_no, x.value AS lead_date, r.phone, r.channel, r.booking_status,
         sb.is_booking, r.tab_segment AS segment_code
  FROM (
    SELECT *, trim(c[7]) AS channel, trim(CASE WHEN year = 2026 THEN c[13] ELSE c[12] END) AS booking_status,
      regexp_replace(regexp_replace(regexp_replace(c[4], '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '\.0$', ''), '[^0-9]', '', 'g') AS p0,
      CASE WHEN length(p0) = 9 AND p0 NOT LIKE '0%' THEN '0' || p0 ELSE p0 END AS p1,
      CASE WHEN length(p1) = 11 AND p1 LIKE '84%' THEN '0' || substr(p1, 3) ELSE p1 END AS phone
    FROM lr_cells WHERE layout = 'centre'
  ) r JOIN cell_dates x ON x.raw = r.c[2]
  LEFT JOIN status_map sb ON sb.raw = r.booking_status
  WHERE x.value IS NOT NULL AND r.phone <> ''
)
