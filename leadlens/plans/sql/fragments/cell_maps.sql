-- use: layout_rows
cell_vals AS (
  SELECT DISTINCT raw FROM (SELECT unnest(cells) AS raw FROM layout_rows UNION ALL SELECT '') WHERE raw IS NOT NULL
),
cell_dates AS (
  SELECT raw,
    CASE
      WHEN regexp_full_match(s, '[0-9]{1,7}') AND s::INT BETWEEN 32 AND 2958465 THEN DATE '1899-12-30' + s::INT
      WHEN regexp_full_match(s, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})')
        THEN TRY(make_date(regexp_extract(s, '^([0-9]{4})-', 1)::INT, regexp_extract(s, '^[0-9]{4}-([0-9]{1,2})-', 1)::INT, regexp_extract(s, '-([0-9]{1,2})$', 1)::INT))
      WHEN regexp_full_match(s, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})')
        THEN TRY(make_date(regexp_extract(s, '/([0-9]{4})$', 1)::INT, regexp_extract(s, '^[0-9]{1,2}/([0-9]{1,2})/', 1)::INT, regexp_extract(s, '^([0-9]{1,2})/', 1)::INT))
      WHEN regexp_full_match(s, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})')
        THEN TRY(make_date(regexp_extract(s, '-([0-9]{4})$', 1)::INT, regexp_extract(s, '^[0-9]{1,2}-([0-9]{1,2})-', 1)::INT, regexp_extract(s, '^([0-9]{1,2})-', 1)::INT))
    END AS value
  FROM (SELECT raw, regexp_replace(raw, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS s FROM cell_vals)
),
status_map AS (
  SELECT v.raw, v.folded,
    EXISTS (SELECT 1 FROM match_rules m WHERE m.rule_set = 'booking_status' AND contains(v.folded, m.keyword)) AS is_booking,
    EXISTS (SELECT 1 FROM match_rules m WHERE m.rule_set = 'arrival_status' AND contains(v.folded, m.keyword)) AS is_arrival
  FROM (
    SELECT raw, regexp_replace(regexp_replace(strip_accents(replace(lower(raw), 'đ', 'd')), '[\s\pZ]+', ' ', 'g'), '^ | $', '', 'g') AS folded
    FROM cell_vals
  ) v
)
