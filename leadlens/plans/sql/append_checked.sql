-- use: breakdowns
SELECT start_date, account_id, ad_id, breakdown_type, spend, messages FROM breakdowns
WHERE ad_id <> '' AND start_date IS NOT NULL AND end_date IS NOT NULL AND account_id IS NOT NULL
  AND breakdown_type IS NOT NULL AND spend IS NOT NULL
