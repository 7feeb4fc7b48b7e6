-- use: visits
SELECT * FROM visits_shifted
