SELECT coalesce(ad_id, '') AS ad_id, coalesce(status, '') AS status, coalesce(effective_status, '') AS effective_status,
       creative.body AS body, creative.title AS title, creative.effective_object_story_id AS story_id,
       creative.thumbnail_url AS thumbnail_url, creative.image_url AS image_url,
       creative.object_story_spec.link_data.picture AS picture_link,
       creative.object_story_spec.photo_data.url AS photo_url,
       creative.object_story_spec.video_data.image_url AS video_image,
       creative.object_story_spec.template_data.picture AS template_picture
FROM ad_details
