-- use: attribution
SELECT * FROM attributed
