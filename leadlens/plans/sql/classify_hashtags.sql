-- use: hashtags
SELECT hashtag, topic, value_class FROM hashtag_map
