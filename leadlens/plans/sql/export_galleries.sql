-- use: ad_facts
WITH cat AS (
  SELECT post_link, arg_max(thumbnail_url, (spend, start_date, ad_id)) AS thumbnail_url,
         arg_max(content, (spend, start_date, ad_id)) AS content, max(spend) AS spend,
         arg_max(owner, (spend, owner)) AS owner
  FROM facts WHERE post_link <> '' GROUP BY post_link
)
SELECT owner, CASE WHEN thumbnail_url <> '' THEN '=IMAGE("' || thumbnail_url || '")' ELSE '' END AS image,
       content, post_link, spend
FROM cat
