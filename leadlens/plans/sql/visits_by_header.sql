-- use: visits
SELECT * FROM visits_header
