SELECT campaign_name,
       coalesce(parts[1], '') AS segment_code, coalesce(parts[2], '') AS owner, coalesce(parts[3], '') AS campaign_date,
       regexp_replace(coalesce(parts[2], ''), '^Bs ', 'BS ') AS owner_fixed
FROM (
  SELECT campaign_name, list_filter(list_transform(string_split(campaign_name, '_'), lambda x: trim(x)), lambda x: x <> '') AS parts
  FROM (SELECT DISTINCT coalesce(campaign_name, '') AS campaign_name FROM ad_insights)
)
