-- use: line_facts
SELECT date, segment_code, owner, spend, clicks, impressions, reach, messages, comments,
       messages + comments AS engagements, ads
FROM ad_sums
