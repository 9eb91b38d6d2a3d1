-- uses: events
SELECT show_id, CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS views,
  count(DISTINCT user_id) AS viewers
FROM ev WHERE show_id IS NOT NULL GROUP BY 1, 2
