conv_current AS (
  SELECT * FROM (
    SELECT DISTINCT * FROM chat_threads
  ) QUALIFY row_number() OVER (PARTITION BY conversation_id ORDER BY fetched_at DESC,
      TRY_CAST(updated_at AS TIMESTAMPTZ) DESC NULLS LAST, updated_at DESC NULLS LAST, messages_count DESC NULLS LAST,
      (page_id IS NOT NULL)::INT + (type IS NOT NULL)::INT + (inserted_at IS NOT NULL AND inserted_at <> '')::INT
        + (updated_at IS NOT NULL)::INT + (messages_count IS NOT NULL)::INT + (has_phone IS NOT NULL)::INT
        + (customer IS NOT NULL)::INT + (last_sent_by IS NOT NULL)::INT + (ads IS NOT NULL)::INT
        + (bookings IS NOT NULL)::INT + (recent_phone_numbers IS NOT NULL)::INT + (tags IS NOT NULL)::INT
        + (fetched_at IS NOT NULL)::INT DESC,
      inserted_at DESC NULLS LAST, type DESC NULLS LAST, recent_phone_numbers DESC NULLS LAST, tags DESC NULLS LAST,
      page_id DESC NULLS LAST) = 1
),
conv_rows AS (
  SELECT c.*, s.owner, s.segment_code,
    coalesce((TRY_CAST(c.inserted_at AS TIMESTAMPTZ) + INTERVAL 7 HOUR)::DATE,
             TRY_CAST(split_part(c.inserted_at, 'T', 1) AS DATE)) AS local_date,
    coalesce(c.type, 'inbox') AS type_read
  FROM conv_current c
  LEFT JOIN (SELECT page_id, arg_min(owner, priority) AS owner, arg_min(segment_code, priority) AS segment_code
             FROM sources WHERE kind = 'page' GROUP BY page_id) s ON s.page_id = c.page_id
  WHERE c.inserted_at IS NOT NULL AND c.inserted_at <> ''
),
conv_flags AS (
  SELECT r.conversation_id,
    coalesce(r.has_phone, false) OR coalesce(len(list_filter(
        CASE WHEN json_type(r.recent_phone_numbers) = 'ARRAY'
               THEN list_transform(list_filter(json_extract(r.recent_phone_numbers, '$[*]'), lambda e: json_type(e) = 'VARCHAR'), lambda e: e ->> '$')
             WHEN json_type(r.recent_phone_numbers) = 'VARCHAR' THEN [r.recent_phone_numbers ->> '$'] END,
        lambda p: regexp_matches(p, '^(0[35789][0-9]{8}|0[24][0-9]{8,9})'))), 0) > 0 AS has_phone_flag,
    coalesce(r.last_sent_by.id = r.page_id, false) OR coalesce(r.last_sent_by.admin_name, '') <> '' AS replied,
    r.type_read = 'inbox' AND r.messages_count >= 3 AS prospect,
    coalesce(len(list_filter(r.bookings, lambda b: b.status IS NULL OR b.status <> 'cancelled')), 0) > 0
      OR EXISTS (
        SELECT 1 FROM (
          SELECT CASE WHEN json_type(t) = 'VARCHAR' THEN t ->> '$' WHEN json_type(t) = 'OBJECT' THEN t ->> '$.name' END AS tag
          FROM (SELECT unnest(json_extract(r.tags, '$[*]')) AS t)
        ) tg, match_rules m
        WHERE m.rule_set = 'booking_tag' AND contains(lower(tg.tag), lower(m.keyword))
      ) AS booked
  FROM conv_rows r
)
