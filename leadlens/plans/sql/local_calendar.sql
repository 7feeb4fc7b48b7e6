WITH i AS (
  SELECT DISTINCT ts FROM (SELECT created_at AS ts FROM chat_messages UNION ALL SELECT polled_at FROM trend_items)
  WHERE ts IS NOT NULL
),
l AS (SELECT ts, (ts::TIMESTAMP + INTERVAL 7 HOUR) AS lt FROM i)
SELECT ts::TIMESTAMP AS ts, lt::DATE AS local_date, year(lt)::INT AS year, month(lt)::INT AS month,
       day(lt)::INT AS day, hour(lt)::INT AS hour,
       (epoch_ms(lt::DATE::TIMESTAMP) - 7 * 3600 * 1000)::BIGINT AS day_start_ms,
       (epoch_ms(lt::DATE::TIMESTAMP) - 7 * 3600 * 1000 + 86400000 - 1)::BIGINT AS day_end_ms
FROM l
