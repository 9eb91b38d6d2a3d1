-- uses: events
-- Events more than one day behind the largest event time received strictly before them.
SELECT event_id, user_id, show_id, rating, event_time, received_at, device,
  max_before - INTERVAL 1 DAY AS lateness_limit,
  CAST(floor((epoch_us(max_before - INTERVAL 1 DAY) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS behind_seconds
FROM (
  SELECT *, max(event_time) OVER (ORDER BY received_at
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS max_before
  FROM ev
) WHERE event_time < max_before - INTERVAL 1 DAY
