WITH b AS (SELECT max(run_end) AS as_of FROM ad_insights)
SELECT i.account_id, i.fetched_at, i.ad_id,
  CASE WHEN regexp_full_match(trim(i.date_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(i.date_start), '%Y-%m-%d')::DATE END AS date_start,
  i.spend
FROM ad_insights i, b
WHERE i.account_id IN (SELECT account_id FROM ad_accounts)
  AND CASE WHEN regexp_full_match(trim(i.date_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(i.date_start), '%Y-%m-%d')::DATE END
      BETWEEN b.as_of - INTERVAL 7 DAY AND b.as_of
