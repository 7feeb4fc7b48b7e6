-- use: conversations
SELECT conversation_id, page_id, owner, segment_code, type_read AS type, local_date, messages_count,
       coalesce(len(ads), 0)::BIGINT AS n_ads
FROM conv_rows
