ad_segment AS (
  SELECT p.account_id, p.campaign_name,
         coalesce(nullif(p.parts[1], ''), nullif(a.segment_code, ''), '') AS segment_code,
         coalesce(s.segment_name, coalesce(nullif(p.parts[1], ''), nullif(a.segment_code, ''), '')) AS segment_name,
         coalesce(p.parts[2], '') AS owner
  FROM (
    SELECT account_id, campaign_name,
           list_filter(list_transform(string_split(campaign_name, '_'), lambda x: trim(x)), lambda x: x <> '') AS parts
    FROM (SELECT DISTINCT account_id, coalesce(campaign_name, '') AS campaign_name FROM ad_insights)
  ) p
  LEFT JOIN ad_accounts a ON a.account_id = p.account_id
  LEFT JOIN segments s ON s.segment_code = coalesce(nullif(p.parts[1], ''), nullif(a.segment_code, ''), '')
)
