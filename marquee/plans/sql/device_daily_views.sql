-- uses: events
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
  coalesce(nullif(lower(regexp_replace(device, '^\s+|\s+$', '', 'g')), ''), 'unknown') AS device,
  count(*) AS views, count(DISTINCT user_id) AS viewers
FROM ev GROUP BY 1, 2
