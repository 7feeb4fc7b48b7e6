-- use: ad_segment
bd_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(date_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(date_start), '%Y-%m-%d')::DATE END AS f_start,
    CASE WHEN regexp_full_match(trim(date_stop), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(date_stop), '%Y-%m-%d')::DATE END AS f_end
  FROM (SELECT DISTINCT * FROM ad_insights WHERE breakdown_type IN ('age_gender', 'region'))
),
bd_win AS (
  SELECT d.account_id, d.breakdown_type, d.f_start, max(l.fetched_at) AS win_at
  FROM (SELECT DISTINCT account_id, breakdown_type, f_start FROM bd_typed WHERE f_start IS NOT NULL) d
  JOIN (SELECT DISTINCT account_id, breakdown_type, fetched_at, run_start, run_end FROM bd_typed) l
    ON l.account_id = d.account_id AND l.breakdown_type = d.breakdown_type AND d.f_start BETWEEN l.run_start AND l.run_end
  GROUP BY ALL
),
breakdowns AS (
  SELECT t.f_start AS start_date, t.f_end AS end_date, t.account_id,
    CASE WHEN regexp_matches(ltrim(trim(coalesce(t.ad_id, '')), ''''), '[0-9]{6,}') THEN regexp_extract(ltrim(trim(coalesce(t.ad_id, '')), ''''), '[0-9]{6,}')
         ELSE ltrim(trim(coalesce(t.ad_id, '')), '''') END AS ad_id,
    t.breakdown_type, coalesce(t.ad_name, '') AS ad_name, coalesce(t.campaign_name, '') AS campaign_name,
    g.segment_code, g.segment_name, g.owner,
    CASE WHEN t.breakdown_type = 'age_gender' THEN t.age END AS age,
    CASE WHEN t.breakdown_type = 'age_gender' THEN t.gender END AS gender,
    CASE WHEN t.breakdown_type = 'region' THEN t.region END AS region,
    TRY_CAST(t.spend AS DOUBLE) AS spend,
    coalesce(trunc(TRY_CAST(t.clicks AS DOUBLE))::BIGINT, 0) AS clicks,
    coalesce(trunc(TRY_CAST(t.impressions AS DOUBLE))::BIGINT, 0) AS impressions,
    coalesce(trunc(TRY_CAST(t.reach AS DOUBLE))::BIGINT, 0) AS reach,
    coalesce(list_sum(list_transform(list_filter(t.actions, lambda a: a.action_type IN ('messaging_first_reply', 'onsite_conversion.messaging_first_reply')), lambda a: coalesce(trunc(TRY_CAST(a.value AS DOUBLE))::BIGINT, 0))), 0)::BIGINT AS messages
  FROM bd_typed t
  JOIN bd_win w ON w.account_id = t.account_id AND w.breakdown_type = t.breakdown_type AND w.f_start = t.f_start AND w.win_at = t.fetched_at
  LEFT JOIN ad_segment g ON g.account_id = t.account_id AND g.campaign_name = coalesce(t.campaign_name, '')
  WHERE t.f_end IS NOT NULL AND TRY_CAST(t.spend AS DOUBLE) > 0
)
