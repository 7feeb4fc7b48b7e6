WITH said AS (
  SELECT account_id, fetched_at,
    CASE WHEN regexp_matches(ltrim(trim(ad_id), ''''), '[0-9]{6,}') THEN regexp_extract(ad_id, '[0-9]{6,}') ELSE ltrim(trim(ad_id), '''') END AS ad_id,
    TRY_CAST(date_start AS DATE) AS day, coalesce(TRY_CAST(spend AS DECIMAL(26, 4)), 0) AS spend,
    coalesce(list_sum(list_transform(list_filter(actions, lambda a: a.action_type IN ('messaging_first_reply', 'onsite_conversion.messaging_first_reply')),
      lambda a: coalesce(trunc(TRY_CAST(a.value AS DOUBLE))::BIGINT, 0))), 0) AS messages
  FROM (SELECT DISTINCT * FROM ad_insights WHERE breakdown_type IS NULL)
  WHERE regexp_full_match(date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
reports AS (
  SELECT account_id, fetched_at, ad_id, day, sum(spend) AS spend, sum(messages) AS messages
  FROM said WHERE ad_id <> '' AND day IS NOT NULL GROUP BY ALL
),
final AS (
  SELECT account_id, ad_id, day, arg_max(spend, fetched_at) AS spend, arg_max(messages, fetched_at) AS messages
  FROM reports GROUP BY ALL
)
SELECT r.account_id, ((r.fetched_at + INTERVAL 7 HOUR)::DATE - r.day)::INT AS lag_days, count(*) AS reports,
  count(*) FILTER (WHERE round(r.spend, 2) = round(f.spend, 2) AND r.messages = f.messages) AS settled,
  sum(r.spend)::DOUBLE AS spend, sum(f.spend)::DOUBLE AS final_spend, sum(r.spend)::DOUBLE / nullif(sum(f.spend)::DOUBLE, 0) AS spend_share
FROM reports r JOIN final f USING (account_id, ad_id, day) GROUP BY ALL
