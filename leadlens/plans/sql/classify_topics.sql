-- use: trend_feed
SELECT keyword, headline, topic, value_class FROM topic_map
