-- use: conversations
SELECT conversation_id, has_phone_flag, replied, prospect, booked FROM conv_flags
