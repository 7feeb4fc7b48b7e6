-- use: ad_facts
SELECT post_link, arg_max(thumbnail_url, (spend, start_date, ad_id)) AS thumbnail_url,
       arg_max(content, (spend, start_date, ad_id)) AS content, max(spend) AS spend, count(DISTINCT ad_id)::BIGINT AS ads
FROM facts WHERE post_link <> '' GROUP BY post_link
