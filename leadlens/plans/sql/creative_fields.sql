-- use: ad_dim
SELECT ad_id, post_id, CASE WHEN post_id = '' THEN '' ELSE 'https://facebook.com/' || post_id END AS post_link,
       content, thumbnail_url
FROM ad_dim
