-- uses: events
SELECT bucket, count(*) AS events, CAST(floor(max(d) / 1000000.0) AS BIGINT) AS max_delay_seconds FROM (
  SELECT epoch_us(received_at) - epoch_us(event_time) AS d,
    CASE WHEN epoch_us(received_at) - epoch_us(event_time) < 0 THEN 'early'
         WHEN epoch_us(received_at) - epoch_us(event_time) < 60000000 THEN 'under_1m'
         WHEN epoch_us(received_at) - epoch_us(event_time) < 3600000000 THEN 'under_1h'
         WHEN epoch_us(received_at) - epoch_us(event_time) < 86400000000 THEN 'under_1d'
         ELSE 'over_1d' END AS bucket
  FROM ev
) GROUP BY bucket
