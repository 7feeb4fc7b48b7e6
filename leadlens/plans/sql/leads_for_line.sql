-- use: lead_table
SELECT lead_date, phone, owner, segment_code, ad_id, is_booking, is_arrival, revenue
FROM lead_table WHERE line = 'clinic' AND phone <> ''
