SELECT account_id, fetched_at, breakdown_type, ad_id,
  CASE WHEN regexp_full_match(trim(date_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(date_start), '%Y-%m-%d')::DATE END AS date_start,
  CASE WHEN regexp_full_match(trim(date_stop), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(date_stop), '%Y-%m-%d')::DATE END AS date_stop,
  TRY_CAST(spend AS DOUBLE) AS spend,
  trunc(TRY_CAST(impressions AS DOUBLE))::BIGINT AS impressions,
  trunc(TRY_CAST(clicks AS DOUBLE))::BIGINT AS clicks,
  trunc(TRY_CAST(reach AS DOUBLE))::BIGINT AS reach,
  coalesce(len(actions), 0)::BIGINT AS n_actions,
  age, gender, region
FROM ad_insights
