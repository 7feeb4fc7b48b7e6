-- use: hashtags
SELECT market, polled_at, key, rank, prev_rank, momentum FROM hashtag_momentum
