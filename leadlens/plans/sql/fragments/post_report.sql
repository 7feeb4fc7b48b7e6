-- use: ad_report
posts AS (
  SELECT start_date, end_date, segment_code, owner, post_id, post_link,
    array_to_string(list_sort(list_distinct(list(ad_id))), ', ') AS ad_ids
  FROM clinic_facts WHERE spend > 0 GROUP BY ALL
),
post_ad AS (SELECT p.*, unnest(string_split(p.ad_ids, ', ')) AS post_ad_id FROM posts p)
