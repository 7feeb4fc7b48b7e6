-- use: transcripts
SELECT * FROM transcript
