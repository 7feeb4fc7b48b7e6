-- use: owner_funnel_rows
SELECT date, segment_code, owner, spend, revenue, phones, bookings, arrivals, customers FROM owner_funnel_rows
ORDER BY date DESC NULLS LAST, spend DESC NULLS LAST, segment_code NULLS LAST, owner NULLS LAST
