-- use: lead_sums
SELECT date, segment_code, owner, leads, phones, bookings, arrivals, customers, revenue FROM lead_sums
