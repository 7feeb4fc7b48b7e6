-- use: ad_report
SELECT date, ad_id, ad_name, campaign_name, segment_code, owner, run_state, (sp4 / 10000)::DOUBLE AS spend,
  impressions::BIGINT AS impressions, clicks::BIGINT AS clicks, messages::BIGINT AS messages, comments::BIGINT AS comments,
  phones::BIGINT AS phones, bookings::BIGINT AS bookings, arrivals::BIGINT AS arrivals, customers::BIGINT AS customers,
  (rv4 / 10000)::DOUBLE AS revenue,
  CASE WHEN impressions > 0 THEN ((sp4 * 1000 * 2 + impressions * 10000) // (2 * impressions * 10000))::DOUBLE END AS cpm,
  CASE WHEN clicks > 0 THEN ((sp4 * 2 + clicks * 10000) // (2 * clicks * 10000))::DOUBLE END AS cpc,
  CASE WHEN impressions > 0 THEN ((clicks::HUGEINT * 10000 * 2 + impressions) // (2 * impressions))::DOUBLE / 10000 END AS ctr,
  CASE WHEN messages + comments > 0 THEN ((sp4 * 2 + (messages + comments) * 10000) // (2 * (messages + comments) * 10000))::DOUBLE END AS cp_mes_cmt,
  CASE WHEN phones > 0 THEN ((sp4 * 2 + phones * 10000) // (2 * phones * 10000))::DOUBLE END AS cp_lead
FROM ad_report
