-- use: attribution
SELECT channel, owner, segment_code FROM channel_alias
