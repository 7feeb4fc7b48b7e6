ad_seen AS (
  SELECT ad_id, arg_max(ad_name, fetched_at) FILTER (WHERE ad_name IS NOT NULL) AS latest_name
  FROM (
    SELECT CASE WHEN regexp_matches(s, '[0-9]{6,}') THEN regexp_extract(s, '[0-9]{6,}') ELSE s END AS ad_id,
           ad_name, fetched_at
    FROM (SELECT ltrim(trim(coalesce(ad_id, '')), '''') AS s, ad_name, fetched_at FROM ad_insights)
  )
  WHERE ad_id <> ''
  GROUP BY ad_id
),
ad_det AS (
  SELECT CASE WHEN regexp_matches(s, '[0-9]{6,}') THEN regexp_extract(s, '[0-9]{6,}') ELSE s END AS ad_id,
         status, effective_status, creative
  FROM (SELECT ltrim(trim(coalesce(ad_id, '')), '''') AS s, * EXCLUDE (ad_id) FROM ad_details)
),
ad_named AS (
  SELECT s.ad_id, s.latest_name, d.ad_id IS NOT NULL AS has_details,
         nullif(d.creative.effective_object_story_id, '') AS sid,
         trim(coalesce(s.latest_name, '')) AS nm,
         regexp_extract_all(trim(coalesce(s.latest_name, '')), '[0-9]{6,}') AS runs,
         trim(coalesce(nullif(d.creative.body, ''), d.creative.title, '')) AS txt,
         coalesce(nullif(d.creative.thumbnail_url, ''), nullif(d.creative.image_url, ''),
                  nullif(d.creative.object_story_spec.link_data.picture, ''),
                  nullif(d.creative.object_story_spec.photo_data.url, ''),
                  nullif(d.creative.object_story_spec.video_data.image_url, ''),
                  nullif(d.creative.object_story_spec.template_data.picture, ''), '') AS thumbnail_url,
         coalesce(d.status, '') AS status, coalesce(d.effective_status, '') AS effective_status,
         coalesce(d.status = 'ACTIVE' AND d.effective_status = 'ACTIVE', false) AS is_active
  FROM ad_seen s LEFT JOIN ad_det d ON s.ad_id = d.ad_id
),
ad_dim AS (
  SELECT ad_id, latest_name, has_details, thumbnail_url, status, effective_status, is_active,
         CASE WHEN length(txt) > 100 THEN left(txt, 100) || '...' ELSE txt END AS content,
         CASE
           WHEN sid IS NOT NULL THEN CASE WHEN contains(sid, '_') THEN split_part(sid, '_', 2) ELSE sid END
           WHEN regexp_full_match(nm, '[0-9]+') THEN nm
           WHEN len(runs) > 0 THEN list_filter(runs, lambda x: length(x) = list_max(list_transform(runs, lambda y: length(y))))[1]
           ELSE nm
         END AS post_id
  FROM ad_named
)
