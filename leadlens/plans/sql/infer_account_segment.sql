WITH c AS (
  SELECT account_id, campaign_name, min(fetched_at) AS first_at,
    upper(coalesce(list_filter(list_transform(string_split(campaign_name, '_'), lambda x: trim(x)), lambda x: x <> '')[1], '')) AS prefix
  FROM ad_insights WHERE campaign_name IS NOT NULL AND campaign_name <> '' GROUP BY account_id, campaign_name
),
p AS (SELECT account_id, prefix, count(*) AS campaigns, min(first_at) AS first_at FROM c WHERE prefix <> '' GROUP BY ALL)
SELECT account_id, prefix AS segment_code, campaigns::BIGINT AS campaigns FROM p
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY campaigns DESC, first_at, prefix) = 1
