-- use: transcripts
SELECT conversation_id, asked_price, left_phone, page_last FROM signals
