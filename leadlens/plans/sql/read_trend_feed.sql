-- use: trend_feed
SELECT market, polled_at, keyword, approx_traffic, headline, source, link FROM feed
