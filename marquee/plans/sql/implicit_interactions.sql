-- uses: events
SELECT user_id, show_id, count(*) AS views, min(event_time) AS first_viewed, max(event_time) AS last_viewed
FROM ev WHERE user_id IS NOT NULL AND show_id IS NOT NULL GROUP BY user_id, show_id
