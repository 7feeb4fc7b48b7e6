-- use: ad_report
SELECT date, ad_id, ad_name, campaign_name, segment_code, owner, (sp4 / 10000)::DOUBLE AS spend,
  impressions::BIGINT AS impressions, clicks::BIGINT AS clicks, phones::BIGINT AS phones, (rv4 / 10000)::DOUBLE AS revenue
FROM ad_report
