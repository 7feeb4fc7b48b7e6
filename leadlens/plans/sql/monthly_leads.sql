-- use: lead_table
SELECT strftime(lead_date, '%Y-%m') AS month, line, owner, count(*)::BIGINT AS leads,
       count(*) FILTER (WHERE is_booking)::BIGINT AS bookings, count(*) FILTER (WHERE is_arrival)::BIGINT AS arrivals,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM lead_table GROUP BY ALL
