-- use: visit_cols
visit_rows AS (
  SELECT v.*, list_transform(range(40), lambda i: coalesce(v.cells[i + 1], '')) AS c,
    CASE WHEN regexp_matches(v.visit_code, '_BA[0-9]{6}') THEN
      TRY(make_date(2000 + substr(regexp_extract(v.visit_code, '_BA([0-9]{6})', 1), 1, 2)::INT,
                    substr(regexp_extract(v.visit_code, '_BA([0-9]{6})', 1), 3, 2)::INT,
                    substr(regexp_extract(v.visit_code, '_BA([0-9]{6})', 1), 5, 2)::INT)) END AS visit_date
  FROM visit_first v
),
visits_header AS (
  SELECT source_id, tab, row_no, visit_code, phone, visit_date,
    CASE WHEN length(t) >= 9 AND t LIKE '0%' THEN 0.0 WHEN regexp_full_match(t, '[0-9]+') THEN t::DOUBLE ELSE 0.0 END AS revenue
  FROM (
    SELECT v.*, regexp_replace(trim(v.c[k.revenue_col + 1]), '[.,]', '', 'g') AS t,
      regexp_replace(regexp_replace(regexp_replace(v.c[k.phone_col + 1], '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '\.0$', ''), '[^0-9]', '', 'g') AS p0,
      CASE WHEN length(p0) = 9 AND p0 NOT LIKE '0%' THEN '0' || p0 ELSE p0 END AS p1,
      CASE WHEN length(p1) = 11 AND p1 LIKE '84%' THEN '0' || substr(p1, 3) ELSE p1 END AS phone
    FROM visit_rows v JOIN visit_cols k ON k.source_id = v.source_id AND k.tab = v.tab
    WHERE v.layout = 'visits_header'
  ) WHERE phone <> ''
),
visits_shifted AS (
  SELECT source_id, tab, row_no, visit_code, phone, visit_date,
    CASE WHEN length(t) >= 9 AND t LIKE '0%' THEN 0.0 WHEN regexp_full_match(t, '[0-9]+') THEN t::DOUBLE ELSE 0.0 END AS revenue
  FROM (
    SELECT v.*,
      regexp_replace(regexp_replace(regexp_replace(v.c[3], '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '\.0$', ''), '[^0-9]', '', 'g') AS a0,
      CASE WHEN length(a0) = 9 AND a0 NOT LIKE '0%' THEN '0' || a0 ELSE a0 END AS a1,
      CASE WHEN length(a1) = 11 AND a1 LIKE '84%' THEN '0' || substr(a1, 3) ELSE a1 END AS ph2,
      regexp_replace(regexp_replace(regexp_replace(v.c[4], '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '\.0$', ''), '[^0-9]', '', 'g') AS b0,
      CASE WHEN length(b0) = 9 AND b0 NOT LIKE '0%' THEN '0' || b0 ELSE b0 END AS b1,
      CASE WHEN length(b1) = 11 AND b1 LIKE '84%' THEN '0' || substr(b1, 3) ELSE b1 END AS ph3,
      ph3 <> '' AND (ph3 = ph2 OR (ph3 LIKE '0%' AND length(ph3) >= 9)) AS shifted,
      CASE WHEN shifted THEN ph3 WHEN ph2 <> '' THEN ph2 ELSE ph3 END AS phone,
      regexp_replace(trim(CASE WHEN shifted THEN v.c[5] ELSE v.c[4] END), '[.,]', '', 'g') AS t
    FROM visit_rows v WHERE v.layout = 'visits_shifted'
  ) WHERE phone <> ''
)
