-- use: transcripts
SELECT count(*)::BIGINT AS conversations, count(*) FILTER (WHERE asked_price)::BIGINT AS price_askers,
  count(*) FILTER (WHERE asked_price AND left_phone)::BIGINT AS askers_with_phone,
  count(*) FILTER (WHERE asked_price AND NOT left_phone AND page_last)::BIGINT AS askers_lost
FROM signals
