-- uses: events
SELECT user_id, count(*) AS events, count(*) FILTER (WHERE _valid) AS rated,
  count(DISTINCT show_id) AS shows, min(event_time) AS first_event, max(event_time) AS last_event
FROM valid WHERE user_id IS NOT NULL GROUP BY user_id
