-- use: attribution
SELECT * FROM matched
