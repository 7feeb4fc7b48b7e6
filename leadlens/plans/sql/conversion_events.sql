-- use: lead_table
SELECT concat_ws(':', source_id, tab, row_no) AS event_id, CASE line WHEN 'clinic' THEN 'Lead' ELSE 'Purchase' END AS event_name,
  epoch(lead_date::TIMESTAMP)::BIGINT - 25200 AS event_time, sha256(regexp_replace(phone, '^0', '84')) AS ph, revenue AS value, 'VND' AS currency
FROM lead_table WHERE phone <> '' AND (line = 'clinic' AND is_booking OR line = 'retail' AND revenue > 0)
