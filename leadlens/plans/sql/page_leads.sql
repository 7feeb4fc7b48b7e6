-- use: lead_parse
SELECT source_id, tab, row_no, subscriber_id, phone, ad_id, lead_date, booking_status, arrival_status,
       is_booking, is_arrival, revenue
FROM page_leads
